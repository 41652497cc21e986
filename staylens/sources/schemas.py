"""Column types of the four raw exports of a rental-market snapshot.

Readers cast these columns by name; a column not listed here passes through
unchanged, so a newer export with extra fields still loads.
"""

from __future__ import annotations

# The listings export: column name and Spark SQL type, in export order.
LISTINGS_COLUMNS = [
    ("id", "bigint"), ("listing_url", "string"), ("scrape_id", "bigint"),
    ("last_scraped", "string"), ("source", "string"), ("name", "string"),
    ("description", "string"), ("neighborhood_overview", "double"),
    ("picture_url", "string"), ("host_id", "bigint"), ("host_url", "string"),
    ("host_name", "string"), ("host_since", "double"), ("host_location", "string"),
    ("host_about", "string"), ("host_response_time", "double"),
    ("host_response_rate", "double"), ("host_acceptance_rate", "double"),
    ("host_is_superhost", "string"), ("host_thumbnail_url", "double"),
    ("host_neighbourhood", "double"), ("host_listings_count", "bigint"),
    ("host_total_listings_count", "double"), ("host_verifications", "double"),
    ("host_has_profile_pic", "string"), ("host_identity_verified", "string"),
    ("neighbourhood", "double"), ("neighbourhood_cleansed", "string"),
    ("neighbourhood_group_cleansed", "double"), ("latitude", "double"),
    ("longitude", "double"), ("property_type", "string"), ("room_type", "string"),
    ("accommodates", "bigint"), ("bathrooms", "double"), ("bathrooms_text", "string"),
    ("bedrooms", "double"), ("beds", "double"), ("amenities", "string"),
    ("price", "string"), ("minimum_nights", "double"), ("maximum_nights", "double"),
    ("calendar_updated", "double"), ("has_availability", "string"),
    ("availability_30", "bigint"), ("availability_60", "bigint"),
    ("availability_90", "bigint"), ("availability_365", "bigint"),
    ("calendar_last_scraped", "string"), ("number_of_reviews", "bigint"),
    ("number_of_reviews_ltm", "bigint"), ("number_of_reviews_l30d", "bigint"),
    ("estimated_occupancy_l365d", "bigint"), ("first_review", "string"),
    ("last_review", "string"), ("review_scores_rating", "double"),
    ("review_scores_accuracy", "double"), ("review_scores_cleanliness", "double"),
    ("review_scores_checkin", "double"), ("review_scores_communication", "double"),
    ("review_scores_location", "double"), ("review_scores_value", "double"),
    ("license", "double"), ("instant_bookable", "double"),
    ("calculated_host_listings_count", "bigint"), ("reviews_per_month", "double"),
]

CALENDAR_COLUMNS = [
    ("listing_id", "bigint"), ("date", "date"), ("available", "string"),
    ("minimum_nights", "bigint"), ("maximum_nights", "bigint"),
]

REVIEWS_COLUMNS = [
    ("listing_id", "bigint"), ("id", "bigint"), ("date", "date"),
    ("reviewer_id", "bigint"), ("reviewer_name", "string"), ("comments", "string"),
]

NEIGHBOURHOODS_COLUMNS = [
    ("neighbourhood_group", "string"), ("neighbourhood", "string"),
]

RAW_TABLES = {
    "listings": LISTINGS_COLUMNS,
    "calendar": CALENDAR_COLUMNS,
    "reviews": REVIEWS_COLUMNS,
    "neighbourhoods": NEIGHBOURHOODS_COLUMNS,
}

# The key each raw table is counted and de-duplicated by.
TABLE_KEYS = {
    "listings": "id",
    "calendar": "listing_id",
    "reviews": "listing_id",
    "neighbourhoods": "neighbourhood",
}


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string such as ``id bigint, name string``."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)
