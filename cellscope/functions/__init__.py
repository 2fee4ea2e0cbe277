"""Reusable column expressions (parsing, validation, time buckets, grid keys)."""

from cellscope.functions.fields import (PIPE, TAB, directory_day, field, is_ascii_digits,
                                        java_width, join_key, split_all, split_fields,
                                        split_first, strict_date, strict_int, width)
from cellscope.functions.timeparts import (clock_hour, clock_minute, clock_second, event_day,
                                           event_time, time_slot)

__all__ = ["PIPE", "TAB", "clock_hour", "clock_minute", "clock_second", "directory_day",
           "event_day", "event_time", "field", "is_ascii_digits", "java_width", "join_key",
           "split_all", "split_fields", "split_first", "strict_date", "strict_int",
           "time_slot", "width"]
