"""The writing system and language of a text, by built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode names of the scripts in everyday use.
SCRIPTS = """
Adlam Arabic Armenian Balinese Bamum Batak Bengali Bopomofo Canadian_Aboriginal Chakma Cham Cherokee Cyrillic
Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han Hangul Hebrew Hiragana Javanese Kannada Katakana Kayah_Li
Khmer Lao Latin Lepcha Limbu Lisu Malayalam Mandaic Meetei_Mayek Mongolian Myanmar New_Tai_Lue Nko Ol_Chiki Oriya
Osage Samaritan Saurashtra Sinhala Sundanese Syloti_Nagri Syriac Tai_Le Tai_Tham Tai_Viet Tamil Telugu Thaana Thai
Tibetan Tifinagh Vai Yi
""".split()

# Function words, and words frequent in reviews of stays, by ISO 639-1 code.
COMMON_WORDS = {
    "en": """the and of to in is was it that for with we our are this very but at from you were have had not be they a on
             great clean host location stay place room apartment would everything nice friendly comfortable recommend""",
    "de": """der die das und ist war ein eine in zu mit wir nicht auf für von sehr es den dem im auch ich sich sind aber bei zum hat haben
             wohnung lage gastgeber zimmer sauber schön gerne wieder alles tolle unterkunft gut freundlich empfehlen""",
    "fr": """le la les et est de des du un une en pour avec nous dans très que qui sur pas au aux était ce il elle vous sont mais à
             appartement logement emplacement hôte séjour propre bien chambre parfait accueil agréable sympathique recommande""",
    "es": """el la los las y es de del un una en para con que muy por no se al lo como pero está fue nos su más todo estaba son
             apartamento departamento ubicación anfitrión limpio lugar habitación excelente estancia casa amable recomiendo""",
    "it": """il lo la gli e è di del della un una in per con che molto non si al ma nel sono abbiamo anche ci era da le
             appartamento posizione pulito casa camera soggiorno ottimo ottima gentile consigliato""",
    "pt": """o a os as e é de do da um uma em para com que muito não se ao mas no na foi nos seu mais está são
             apartamento localização anfitrião limpo quarto estadia ótimo ótima lugar recomendo""",
    "nl": """de het een en is van in te met wij we niet op voor zeer dat was ook aan zijn maar er bij heel naar
             appartement locatie gastheer schoon kamer verblijf fijn goed mooi aanrader""",
}

# Scripts that, as a rule, stand for one language.
LANGUAGE_OF_SCRIPT = {
    "Cyrillic": "ru", "Thai": "th", "Hangul": "ko", "Hiragana": "ja", "Katakana": "ja", "Greek": "el", "Hebrew": "he",
    "Arabic": "ar", "Devanagari": "hi", "Bengali": "bn", "Tamil": "ta", "Telugu": "te", "Georgian": "ka",
    "Armenian": "hy", "Khmer": "km", "Lao": "lo", "Myanmar": "my", "Sinhala": "si", "Tibetan": "bo",
}


def letters(text: Column) -> Column:
    """The letters of ``text`` that belong to one script, in order."""
    return F.regexp_replace(text, r"[\P{L}\p{IsCommon}\p{IsInherited}]+", "")


def _commonest(counts: dict[str, Column], fallback: str) -> Column:
    """The name with the highest count, ties by name; ``fallback`` when all are 0."""
    ranked = [F.struct((-count).cast("double").alias("n"), F.lit(name).alias("name")) for name, count in counts.items()]
    return F.array_min(F.array(*ranked, F.struct(F.lit(-0.5).alias("n"), F.lit(fallback).alias("name"))))["name"]


def writing_system(own: Column) -> Column:
    """The script with most of the ``letters`` given, ties by name; 'none' without any.

    Most texts use one script, which one pattern tells. Letters of scripts out
    of everyday use count as 'other'.
    """
    system = _commonest({s: F.length(F.regexp_replace(own, rf"\P{{Is{s}}}+", "")) for s in SCRIPTS}, "other")
    for script in ["Thai", "Cyrillic", "Hangul", "Han", "Latin"]:
        system = F.when(own.rlike(rf"^\p{{Is{script}}}+$"), script).otherwise(system)
    return F.when(F.length(own) > 0, system).otherwise("none")


def language(text: Column, own: Column, system: Column) -> Column:
    """The ISO 639-1 code of the language most of ``text`` is in, else 'und'.

    ``own`` are its letters and ``system`` their main script. Latin text goes to the
    language with most of its common words; Han text with a share of kana is
    Japanese. The other scripts go to their most common language, apart from
    Cyrillic with Ukrainian letters.
    """
    def told_by(words: Column) -> Column:
        return _commonest({code: F.size(F.array_intersect(words, F.array(*[F.lit(w) for w in known.split()])))
                           for code, known in COMMON_WORDS.items()}, "und")

    # an array of one, so that the text is split once for all languages
    latin = F.get(F.transform(F.array(F.split(F.lower(text), r"[^\p{L}\p{M}]+")), told_by), F.lit(0))
    kana = F.length(F.regexp_replace(own, r"[^\p{IsHiragana}\p{IsKatakana}]+", ""))
    code = F.lit("und")
    for script, name in LANGUAGE_OF_SCRIPT.items():
        code = F.when(system == script, name).otherwise(code)
    return (F.when(system == "Latin", latin)
            .when(system == "Han", F.when(kana * 10 >= F.length(own), "ja").otherwise("zh"))
            .when((system == "Cyrillic") & text.rlike("[іїєґІЇЄҐ]"), "uk").otherwise(code))
