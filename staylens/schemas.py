"""Column lists, typing rules and fixed values shared by every job.

The listings extract and the weather archive fix the names below; the jobs bind
columns by these names and never by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 40 listing columns every snapshot must carry, in output order.
LISTING_COLUMNS = (
    "id",
    "last_scraped",
    "name",
    "host_id",
    "host_name",
    "host_since",
    "host_location",
    "host_response_time",
    "host_response_rate",
    "host_acceptance_rate",
    "host_is_superhost",
    "host_listings_count",
    "neighbourhood_cleansed",
    "neighbourhood_group_cleansed",
    "latitude",
    "longitude",
    "property_type",
    "room_type",
    "accommodates",
    "bathrooms_text",
    "bedrooms",
    "beds",
    "price",
    "minimum_nights",
    "maximum_nights",
    "has_availability",
    "availability_365",
    "number_of_reviews",
    "number_of_reviews_ltm",
    "estimated_occupancy_l365d",
    "estimated_revenue_l365d",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
    "instant_bookable",
    "reviews_per_month",
)

# Text read as null when it is the whole field (case-sensitive): the missing-value
# markers of the common CSV readers, the empty string included.
NULL_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Typing rule of each listing column after staging: (kind, Spark type).
# kinds: text, integer, date, money, rate, flag, decimal (bounded by RANGES).
STAGED_TYPES = {
    "id": ("integer", T.LongType()),
    "last_scraped": ("date", T.DateType()),
    "name": ("text", T.StringType()),
    "host_id": ("integer", T.LongType()),
    "host_name": ("text", T.StringType()),
    "host_since": ("date", T.DateType()),
    "host_location": ("text", T.StringType()),
    "host_response_time": ("text", T.StringType()),
    "host_response_rate": ("rate", T.DecimalType(5, 2)),
    "host_acceptance_rate": ("rate", T.DecimalType(5, 2)),
    "host_is_superhost": ("flag", T.BooleanType()),
    "host_listings_count": ("integer", T.IntegerType()),
    "neighbourhood_cleansed": ("text", T.StringType()),
    "neighbourhood_group_cleansed": ("text", T.StringType()),
    "latitude": ("decimal", T.DecimalType(9, 6)),
    "longitude": ("decimal", T.DecimalType(9, 6)),
    "property_type": ("text", T.StringType()),
    "room_type": ("text", T.StringType()),
    "accommodates": ("integer", T.IntegerType()),
    "bathrooms_text": ("text", T.StringType()),
    "bedrooms": ("integer", T.IntegerType()),
    "beds": ("integer", T.IntegerType()),
    "price": ("money", T.DecimalType(12, 2)),
    "minimum_nights": ("integer", T.IntegerType()),
    "maximum_nights": ("integer", T.IntegerType()),
    "has_availability": ("flag", T.BooleanType()),
    "availability_365": ("integer", T.IntegerType()),
    "number_of_reviews": ("integer", T.IntegerType()),
    "number_of_reviews_ltm": ("integer", T.IntegerType()),
    "estimated_occupancy_l365d": ("integer", T.IntegerType()),
    "estimated_revenue_l365d": ("money", T.DecimalType(14, 2)),
    "review_scores_rating": ("decimal", T.DecimalType(3, 2)),
    "review_scores_accuracy": ("decimal", T.DecimalType(3, 2)),
    "review_scores_cleanliness": ("decimal", T.DecimalType(3, 2)),
    "review_scores_checkin": ("decimal", T.DecimalType(3, 2)),
    "review_scores_communication": ("decimal", T.DecimalType(3, 2)),
    "review_scores_location": ("decimal", T.DecimalType(3, 2)),
    "review_scores_value": ("decimal", T.DecimalType(3, 2)),
    "instant_bookable": ("flag", T.BooleanType()),
    "reviews_per_month": ("decimal", T.DecimalType(6, 2)),
}

# Inclusive value ranges of bounded columns (None: no bound on that side).
RANGES = {
    "host_response_rate": (0, 100),
    "host_acceptance_rate": (0, 100),
    "latitude": (-90, 90),
    "longitude": (-180, 180),
    "review_scores_rating": (0, 5),
    "review_scores_accuracy": (0, 5),
    "review_scores_cleanliness": (0, 5),
    "review_scores_checkin": (0, 5),
    "review_scores_communication": (0, 5),
    "review_scores_location": (0, 5),
    "review_scores_value": (0, 5),
    "reviews_per_month": (0, None),
}

TYPED_COLUMNS = tuple(c for c in LISTING_COLUMNS if STAGED_TYPES[c][0] != "text")

SCORE_COLUMNS = (
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
)

HOST_COLUMNS = (
    "host_id",
    "host_name",
    "host_since",
    "host_location",
    "host_response_time",
    "host_response_rate",
    "host_acceptance_rate",
    "host_is_superhost",
    "host_listings_count",
)

PROPERTY_COLUMNS = ("property_type", "room_type", "accommodates", "bathrooms_text", "bedrooms", "beds")

LOCATION_COLUMNS = ("neighbourhood_cleansed", "neighbourhood_group_cleansed", "latitude", "longitude")

# Daily variables of the weather archive and the column each becomes.
WEATHER_VARIABLES = (
    ("temperature_2m_mean", "temp_mean_c"),
    ("temperature_2m_max", "temp_max_c"),
    ("temperature_2m_min", "temp_min_c"),
    ("daylight_duration", "daylight_duration_s"),
    ("sunshine_duration", "sunshine_duration_s"),
    ("precipitation_sum", "precipitation_sum_mm"),
    ("rain_sum", "rain_sum_mm"),
    ("precipitation_hours", "precipitation_hours"),
    ("windspeed_10m_max", "wind_max_speed_kmh"),
    ("winddirection_10m_dominant", "wind_dominant_direction_deg"),
)

WEATHER_MEASURES = tuple(out for _, out in WEATHER_VARIABLES)

# Measures correlated with ratings: all but the wind bearing, which is circular.
CORRELATED_MEASURES = tuple(m for m in WEATHER_MEASURES if m != "wind_dominant_direction_deg")

# The studied point and the snapshot dates of the analysis.
MAIN_POINT = (-33.9388, 18.6462)
JUNE_SNAPSHOT = "2025-06-25"
SEPTEMBER_SNAPSHOT = "2025-09-28"

# Fixed request settings of the weather archive.
WEATHER_TIMEZONE = "GMT+2"
WEATHER_UNITS = (
    ("temperature_unit", "celsius"),
    ("wind_speed_unit", "kmh"),
    ("precipitation_unit", "mm"),
    ("timeformat", "iso8601"),
)
WEATHER_TIMEOUT_S = 30
LISTINGS_TIMEOUT_S = 120

FACT_COLUMNS = (
    "listing_id",
    "host_id",
    "property_id",
    "room_type",
    "location_id",
    "last_scraped",
    "weather_id",
    "price",
    "minimum_nights",
    "maximum_nights",
    "availability_365",
    "occupancy_rate",
    "estimated_revenue",
    *SCORE_COLUMNS,
    "reviews_per_month",
    "has_availability",
    "instant_bookable",
    "number_of_reviews",
    "number_of_reviews_ltm",
)

DIM_WEATHER_COLUMNS = ("weather_id", "weather_date", *WEATHER_MEASURES)

DATE_PART_COLUMNS = ("day", "month", "month_name", "quarter", "year", "season")
