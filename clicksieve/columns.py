"""Column names shared across jobs."""

ID_COLUMNS = ("ip", "app", "device", "os", "channel")
LABEL = "is_attributed"
EVENT_TIME = "event_timestamp"

# Many clicks fall in the same second; click_id breaks ties so results do not depend on the table's row order.
CLICK_ORDER = (EVENT_TIME, "click_id")

SPLITS = ("train", "val", "test")

# Numeric features of the click models, in input order.
BEHAVIOR_FEATURES = (
    "hour",
    "day",
    "ip_click_count",
    "ip_unique_apps",
    "app_freq",
    "channel_freq",
    "device_freq",
    "next_click_delta",
    "prev_click_delta",
    "ip_device_os_cumcount",
    "ip_app_cumcount",
    "ip_hh_app_count",
    "ip_hh_device_count",
    "app_channel_count",
    "ip_unique_channels",
)
# Calendar and basic frequency features, used by the lightweight analyses.
FREQUENCY_FEATURES = BEHAVIOR_FEATURES[:7]
# Log-transformed features; all others are integers.
LOG_FEATURES = (
    "next_click_delta",
    "prev_click_delta",
    "ip_device_os_cumcount",
    "ip_app_cumcount",
)

# Categorical features of the click models and their vocabulary sizes.
VOCABULARY_SIZES = {"app": 1024, "channel": 512, "device": 4096, "os": 1024, "hour": 24}
CATEGORY_CODES = tuple(f"{name}_code" for name in VOCABULARY_SIZES)
