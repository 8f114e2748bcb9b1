"""Column expressions shared by the models. All are built from Spark's own functions, so they
stay inside whole-stage code generation and never leave the JVM."""

from martkit.functions.scalars import (
    MONEY,
    cents_to_currency,
    clean_lower,
    clean_upper,
    date_spine,
    duration_text,
    epoch_micros,
    fill_session_id,
    format_duration,
    is_positive_int,
    is_valid_plan_code,
    literal,
    load_stamp,
    micros_between,
    money,
    month_start,
    normalize_status,
    register_sql_functions,
    seconds_between,
    surrogate_key,
    week_start,
)

__all__ = ["MONEY", "cents_to_currency", "clean_lower", "clean_upper", "date_spine", "duration_text", "epoch_micros", "fill_session_id",
           "format_duration", "is_positive_int", "is_valid_plan_code", "literal", "load_stamp", "micros_between", "money",
           "month_start", "normalize_status", "register_sql_functions", "seconds_between", "surrogate_key", "week_start"]
