"""Column expressions used by the operators: all built-in Spark functions,
so they stay inside generated code and need no Python at run time."""

from faultscope.functions.text import (
    contains_word,
    epoch_micros,
    fault_tag,
    from_epoch_micros,
    history_cause,
    history_date,
    history_downtime,
    is_history_file,
    is_log_file,
    log_time,
    log_time_prefix,
    micros_between,
    minutes_between,
    snapshot_label,
    subsystem,
    time_from_prefix,
)

__all__ = [
    "contains_word",
    "epoch_micros",
    "fault_tag",
    "from_epoch_micros",
    "history_cause",
    "history_date",
    "history_downtime",
    "is_history_file",
    "is_log_file",
    "log_time",
    "log_time_prefix",
    "micros_between",
    "minutes_between",
    "snapshot_label",
    "subsystem",
    "time_from_prefix",
]
