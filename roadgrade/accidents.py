"""Accident report schema, column groups and severity model configuration."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadgrade.learning import (
    BaggedTrees,
    DecisionTree,
    GridSearch,
    Logistic,
    RandomForest,
)

KEY = "accident_id"
LABEL = "severity"
SEVERITY_LEVELS = (1, 2, 3, 4)
SEVERE_THRESHOLD = 3

# Raw report schema, in the column order of the CSV exports.
REPORT_SCHEMA = """
    accident_id string, severity int, start_time string, end_time string,
    start_lat double, start_lng double, end_lat double, end_lng double, distance_mi double, description string,
    street_number double, street string, side string, city string, county string, state string, zipcode string,
    country string, timezone string, airport_code string, weather_timestamp string,
    temperature_f double, wind_chill_f double, humidity_pct double, pressure_in double, visibility_mi double,
    wind_direction string, wind_speed_mph double, precipitation_in double, weather_condition string,
    amenity boolean, bump boolean, crossing boolean, give_way boolean, junction boolean, no_exit boolean,
    railway boolean, roundabout boolean, station boolean, stop boolean, traffic_calming boolean,
    traffic_signal boolean, turning_loop boolean,
    sunrise_sunset string, civil_twilight string, nautical_twilight string, astronomical_twilight string
"""
REPORT_COLUMNS = tuple(column.split()[0] for column in REPORT_SCHEMA.split(","))

# CSV header names for the same columns.
HEADERS = tuple("""
    ID Severity Start_Time End_Time Start_Lat Start_Lng End_Lat End_Lng Distance(mi) Description
    Number Street Side City County State Zipcode Country Timezone Airport_Code Weather_Timestamp
    Temperature(F) Wind_Chill(F) Humidity(%) Pressure(in) Visibility(mi)
    Wind_Direction Wind_Speed(mph) Precipitation(in) Weather_Condition
    Amenity Bump Crossing Give_Way Junction No_Exit Railway Roundabout Station Stop Traffic_Calming
    Traffic_Signal Turning_Loop Sunrise_Sunset Civil_Twilight Nautical_Twilight Astronomical_Twilight
    """.split())

# CSV headers that every file must have, and headers whose column name is not a plain snake_case conversion.
REQUIRED_HEADERS = ("Severity", "Start_Time", "End_Time", "State", "Wind_Direction")
RENAMED_HEADERS = {"ID": KEY, "Number": "street_number", "Humidity(%)": "humidity_pct"}

TIME_COLUMNS = ("start_time", "end_time")
REQUIRED_COLUMNS = (*TIME_COLUMNS, "state", "wind_direction")
CALENDAR_COLUMNS = (
    "start_year",
    "start_month",
    "start_day",
    "start_hour",
    "start_weekday",
)
WEATHER_NUMERIC_COLUMNS = (
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
)
NUMERIC_COLUMNS = ("start_lat", "start_lng", "distance_mi", *WEATHER_NUMERIC_COLUMNS)
DAYLIGHT_COLUMNS = (
    "sunrise_sunset",
    "civil_twilight",
    "nautical_twilight",
    "astronomical_twilight",
)
WEATHER_CATEGORICAL_COLUMNS = ("wind_direction", "weather_condition", *DAYLIGHT_COLUMNS)
ONE_HOT_COLUMNS = ("side", "civil_twilight", "wind_direction")
ROAD_FLAG_COLUMNS = (
    "amenity",
    "bump",
    "crossing",
    "give_way",
    "junction",
    "no_exit",
    "railway",
    "roundabout",
    "station",
    "stop",
    "traffic_calming",
    "traffic_signal",
)

# Mostly null, constant or metadata columns. They are dropped before validation and deduplication.
DROPPED_COLUMNS = (
    "street_number",
    "country",
    "weather_timestamp",
    "wind_chill_f",
    "precipitation_in",
    "turning_loop",
)

# Columns used for completeness checks and deduplication, but not as features.
DESCRIPTIVE_COLUMNS = (
    "end_lat",
    "end_lng",
    "description",
    "street",
    "city",
    "county",
    "state",
    "zipcode",
    "timezone",
    "airport_code",
    "weather_condition",
    "sunrise_sunset",
    "nautical_twilight",
    "astronomical_twilight",
)

# Normalizes wind direction variants to one of eight compass points, calm or variable.
WIND_DIRECTION_MAP = {
    "North": "N",
    "NNE": "NE",
    "ENE": "NE",
    "East": "E",
    "ESE": "SE",
    "SSE": "SE",
    "South": "S",
    "SSW": "SW",
    "WSW": "SW",
    "West": "W",
    "WNW": "NW",
    "NNW": "NW",
    "Calm": "CALM",
    "Variable": "VAR",
}

# A feed message is a report plus these two ordering columns. The highest pair identifies a report's latest version.
MESSAGE_KEY = "message_id"
MESSAGE_ORDER = ("sent_at", MESSAGE_KEY)

SAMPLE_SIZE = 200_000
FOREST_ROW_CAP = 20_000
TEST_FRACTION = 0.2
SPLIT_SEED = 124
MODEL_SEED = 42
N_FOLDS = 5
SELECTION_METRIC = "weighted_precision"

# Convergence tolerance for logistic fits whose coefficients or probabilities matter, not just the predicted class.
TIGHT_TOLERANCE = 1e-8

LOGISTIC = Logistic(max_iter=500)
TREE = DecisionTree(
    max_depth=13, min_samples_leaf=10, min_samples_split=45, seed=MODEL_SEED
)
FOREST = RandomForest(
    max_depth=13,
    min_samples_leaf=15,
    min_samples_split=15,
    bootstrap=False,
    seed=MODEL_SEED,
)
BAGGED_TREES = BaggedTrees(
    max_depth=13, min_samples_leaf=10, min_samples_split=45, seed=MODEL_SEED
)

# Hyperparameter grids for the tree and forest searches.
TREE_MIN_SAMPLES_VALUES = (10, 15, 30, 45, 60)
TREE_GRID = {
    "max_depth": (3, 5, 7, 9, 11, 13),
    "min_samples_leaf": TREE_MIN_SAMPLES_VALUES,
    "min_samples_split": TREE_MIN_SAMPLES_VALUES,
}
FOREST_GRID = {
    "max_depth": (11, 13),
    "min_samples_leaf": (15, 30),
    "min_samples_split": (15, 30),
}
TREE_SEARCH = GridSearch(TREE, TREE_GRID, N_FOLDS, seed=MODEL_SEED)
FOREST_SEARCH = GridSearch(FOREST, FOREST_GRID, N_FOLDS, seed=MODEL_SEED)

# Candidate models compared in a full run. Ties are broken by this order.
CONTENDERS = {
    "logistic_regression": LOGISTIC,
    "decision_tree": TREE_SEARCH,
    "random_forest": FOREST_SEARCH,
    "bagged_trees": BAGGED_TREES,
}


def is_severe() -> Column:
    """Return whether a report's severity is at least `SEVERE_THRESHOLD`, or null if it is unlabelled."""
    return F.col(LABEL) >= SEVERE_THRESHOLD
