"""Defaults shared by the detectors, features and model.

The detector defaults are those of the monitor scripts whose behaviour the
detectors reproduce: a watched service on TCP port 443 shown as ``HTTPS``,
10-minute epochs, a full-segment payload length of 16406 bytes, count
thresholds of 10 and size thresholds of 750 with a 100-byte band.
"""

SERVICE_PORT = 443
SERVICE_PROTO = "tcp"
SERVICE_NAME = "HTTPS"
EPOCH = "10 minutes"
EPOCH_OFFSET = "0 seconds"
FULL_PACKET_LEN = 16406
SHORT_CONN_MAX_US = 1_000_000
COUNT_THRESHOLD = 10
SIZE_THRESHOLD = 750
SIZE_DEVIATION = 100
TOP_SIZES = 10

# The flow-meter label of brute-force flows, spelled exactly as the meter
# writes it: the middle character is U+FFFD (REPLACEMENT CHARACTER).
BRUTE_FORCE_LABEL = "Web Attack � Brute Force"

# Flow-feature parameters: the group counts are floor-divided by this
# "interval" factor, and flows shorter than the duration limit are short.
FEATURE_DIVISOR = 10
SHORT_FLOW_LIMIT = 200

# Seeded holdout: about this percentage of flows is held out.
SPLIT_SEED = 42
TEST_PERCENT = 20

# Random forest settings.
FOREST_TREES = 100
FOREST_SEED = 42
FOREST_MAX_DEPTH = 12

# Notice rows: constant columns of the monitor's notice layout.
NOTICE_ACTION = "Notice::ACTION_LOG"
NOTICE_SUPPRESS_FOR = 3600.0
