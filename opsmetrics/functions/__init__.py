"""Column -> Column helpers. All are built-in Spark expressions (JVM side,
inside whole-stage code generation); none is a Python UDF."""

from opsmetrics.functions.consent import ConsentToken, is_json_object, parse_consent_token
from opsmetrics.functions.numeric import (
    duration_bucket,
    money_sum,
    ratio_half_up,
    round_half_even,
    round_half_up,
    typed,
)
from opsmetrics.functions.text import keep_letters, strip_non_ascii
from opsmetrics.functions.timefn import (
    datehour_key,
    epoch_to_date,
    epoch_to_local,
    epoch_to_timestamp,
    local_date,
    local_to_utc,
    parse_utc_datetime,
    seconds_between,
    utc_date,
    utc_hour,
    utc_hour_start,
)

__all__ = [
    "ConsentToken",
    "is_json_object",
    "parse_consent_token",
    "duration_bucket",
    "money_sum",
    "ratio_half_up",
    "round_half_even",
    "round_half_up",
    "typed",
    "keep_letters",
    "strip_non_ascii",
    "datehour_key",
    "epoch_to_date",
    "epoch_to_local",
    "epoch_to_timestamp",
    "local_date",
    "local_to_utc",
    "parse_utc_datetime",
    "seconds_between",
    "utc_date",
    "utc_hour",
    "utc_hour_start",
]
