"""Column names shared by all jobs, and their mapping to CSV headers and JSON fields."""

SENSORS = {
    "gf": ("gfx", "gfy", "gfz"),
    "a": ("ax", "ay", "az"),
    "w": ("wx", "wy", "wz"),
}
AXES = tuple(axis for axes in SENSORS.values() for axis in axes)
SMOOTHED_AXES = tuple(f"{axis}_smoothed" for axis in AXES)
MAGNITUDES = tuple(f"{sensor}_mag" for sensor in SENSORS)
POSITION = ("latitude", "longitude")
ORIENTATION = ("azimuth", "pitch", "roll")

# Numeric columns of a logged line, in the logger's narrow and wide layouts.
READINGS = ("time_s", *AXES, *POSITION, "speed")
WIDE_READINGS = ("time_s", *AXES, *ORIENTATION, *POSITION, "speed")

# Input features for the sample-level, window-level and frame-level models.
SAMPLE_FEATURES = WIDE_READINGS[1:]
WINDOW_MEASURES = (*AXES, "speed", *MAGNITUDES, "distance")
WINDOW_FEATURES = tuple(f"avg_{measure}" for measure in WINDOW_MEASURES)
CHANNELS = ("time_s", "sampling_interval", *SMOOTHED_AXES, "speed")
UNSMOOTHED_CHANNELS = ("time_s", "sampling_interval", *AXES, "speed")

CLEAN_SAMPLE_COLUMNS = (
    "filename",
    *READINGS,
    "activity",
    "sampling_interval",
    "window_index",
    "gf_magnitude",
    *SMOOTHED_AXES,
    *MAGNITUDES,
    "distance",
)

# An activity's index in this tuple is its class label.
ACTIVITIES = ("walk", "run", "skate")
PROBABILITIES = tuple(f"p_{activity}" for activity in ACTIVITIES)
LATENT_SIZE = 4

FILE_KEY = ("folder", "file_name")
SEGMENT_KEY = ("recording", "segment")
WINDOW_KEY = (*SEGMENT_KEY, "window_index")
FRAME_KEY = ("filename", "frame_index")
EPOCH_KEY = ("run_id", "epoch_no", "split")
TIME_ORDER = ("time_s", "sample_id")

# Columns that are named differently in CSV headers and JSON fields. Files also spell gf as gF.
_FILE_COLUMN_NAMES = {
    "time_s": "time",
    "azimuth": "Azimuth",
    "pitch": "Pitch",
    "roll": "Roll",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "speed": "Speed",
    "avg_speed": "avg_Speed",
    "window_index": "interval",
}


def get_file_column_name(column: str) -> str:
    """Return the header or field name used for ``column`` in prepared files."""
    return _FILE_COLUMN_NAMES.get(column, column.replace("gf", "gF"))


# The logger's own exports also include the unit in the speed header.
EXPORT_HEADERS = {name: get_file_column_name(name) for name in WIDE_READINGS} | {
    "speed": "Speed (m/s)"
}
