"""DuckDB SQL fragments shared by the SQL statements that state each job's expected result.

Each statement runs over the tables registered as views under their own
names (readings, late_readings, bin_widths, channel_bounds); the tests compare
every job with its statement.
"""

# Accepted time text (ISO-8601 UTC, 0-3 fraction digits, literal Z) and the two parse formats.
TIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z"


def parsed_time(col: str) -> str:
    """SQL: parsed instant of a time text, null unless it has the accepted shape."""
    return (f"CASE WHEN regexp_full_match({col}, '{TIME_PATTERN}') THEN "
            f"try_strptime({col}, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) END")


def run_text(col: str) -> str:
    """SQL: digits of a float id; shortest round-trip from 2^63 on, exact and rounded to hundreds or tens below."""
    s = f"CAST(abs({col}) AS VARCHAR)"
    mant = f"split_part({s}, 'e', 1)"
    frac = f"CASE WHEN contains({mant}, '.') THEN length(split_part({mant}, '.', 2)) ELSE 0 END"
    exact = f"CAST(round(abs({col})) AS HUGEINT)"
    unit = f"CASE WHEN abs({col}) >= 2.0 ** 61 THEN 100 WHEN abs({col}) >= 2.0 ** 58 THEN 10 ELSE 1 END"
    return (f"CASE WHEN {col} IS NULL OR isnan({col}) THEN NULL "
            f"WHEN abs({col}) >= 2.0 ** 63 THEN replace({mant}, '.', '') || "
            f"repeat('0', CAST(split_part({s}, 'e', 2) AS INTEGER) - {frac}) "
            f"ELSE CAST(({exact} + ({unit}) // 2) // ({unit}) * ({unit}) AS VARCHAR) END")


def flagged_cte(table: str = "readings") -> str:
    """CTE body: raw rows cast and flagged like the cleaning job (run id kept as the raw float)."""
    return f"""
    SELECT {parsed_time('r.time')} AS time, r.value, r.field,
           TRY_CAST(r.robot_id AS INTEGER) AS robot_id, r.run_uuid AS run_key, r.sensor_type,
           coalesce(r.value BETWEEN b.min_value AND b.max_value, false) AS is_valid_range
    FROM {table} r LEFT JOIN channel_bounds b ON r.field = b.field"""


def clean_cte(table: str = "readings") -> str:
    """CTE body: clean rows (no null, no NaN, parseable time, in range), run id as raw float."""
    return f"""
    SELECT time, value, field, robot_id, run_key, sensor_type, true AS time_is_valid,
           is_valid_range
    FROM ({flagged_cte(table)}) f
    WHERE time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND field IS NOT NULL
      AND robot_id IS NOT NULL AND run_key IS NOT NULL AND sensor_type IS NOT NULL AND is_valid_range"""


CHANNELS = ("x_1", "y_1", "z_1", "x_2", "y_2", "z_2",
            "fx_1", "fy_1", "fz_1", "fx_2", "fy_2", "fz_2")


def sparse_cte(clean: str = "clean") -> str:
    cols = ", ".join(
        f"min(CASE WHEN field = '{c.rsplit('_', 1)[0]}' AND robot_id = {c.rsplit('_', 1)[1]} "
        f"THEN value END) AS {c}" for c in CHANNELS)
    return f"SELECT time, run_key, {cols} FROM {clean} GROUP BY time, run_key"


def aligned_cte(sparse: str = "sparse", width_ms: str = "10") -> str:
    """CTE body: complete bins; each channel from the earliest sparse row of the bin holding it."""
    bin_expr = (f"make_timestamp(epoch_us(time) - (epoch_us(time) % ({width_ms} * 1000)))")
    cols = ", ".join(f"arg_min({c}, CASE WHEN {c} IS NOT NULL THEN time END) AS {c}" for c in CHANNELS)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in CHANNELS)
    return (f"SELECT * FROM (SELECT {bin_expr} AS time, run_key, {cols} FROM {sparse} "
            f"GROUP BY 1, run_key) WHERE {nn}")
