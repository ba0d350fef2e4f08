"""Each query restated in plain DuckDB SQL, as an independent statement of its result.

The statements run over views named after the six ping tables and are written the
direct way: per-client window functions, `count(DISTINCT ...)` and full outer joins,
none of the shuffle-avoiding rewrites of the Spark plans. The tests compare every
Spark query with its statement here. The run date is derived the same way the jobs
derive it by default: the newest live migration ping, less a quarter of an hour.
"""

from __future__ import annotations

from shiftwatch.spec import DEFAULT_SPEC

_SPEC = DEFAULT_SPEC
_C = _SPEC.components


def _utc(col: str = "submission_timestamp") -> str:
    return f"timezone('UTC', {col})"


def _day(col: str = "submission_timestamp") -> str:
    return f"CAST({_utc(col)} AS DATE)"


_PARAMS = f"params AS (SELECT CAST({_utc('max(submission_timestamp)')} - INTERVAL 15 MINUTE AS DATE) AS as_of FROM migration_live)"


def _current(name: str, live: str, stable: str) -> str:
    """Source view: live rows dated as_of plus stable rows dated before it."""
    return f"""{name} AS (
  SELECT {_day('t.submission_timestamp')} AS date, {_utc('t.submission_timestamp')} AS ts, t.*
  FROM {live} t, params WHERE {_day('t.submission_timestamp')} = params.as_of
  UNION ALL
  SELECT {_day('t.submission_timestamp')} AS date, {_utc('t.submission_timestamp')} AS ts, t.*
  FROM {stable} t, params WHERE {_day('t.submission_timestamp')} < params.as_of
)"""


def _key(key: str) -> str:
    return f"list_filter(metrics.labeled_string.{_SPEC.versions_field}, lambda x: x.key = '{key}')[1].value"


def _long(src: str = "mig") -> str:
    """One row per ping and component."""
    items = []
    for c in _C:
        attempted = f"metrics.boolean.migration_{c}_any_failures IS NOT NULL OR {_key(c)} IS NOT NULL"
        if c in _SPEC.success_reason_attempts:
            attempted += f" OR metrics.counter.migration_{c}_success_reason IS NOT NULL"
        if c in _SPEC.other_version_attempts:
            attempted += f" OR {_key(_SPEC.other_key)} IS NOT NULL"
        items.append(
            "{"
            f"'migration_type': '{c}', "
            f"'any_failures': metrics.boolean.migration_{c}_any_failures, "
            f"'failure_reason': metrics.counter.migration_{c}_failure_reason, "
            f"'success_reason': metrics.counter.migration_{c}_success_reason, "
            f"'duration': metrics.timespan.migration_{c}_total_duration.value, "
            f"'migration_version': {_key(c)}, "
            f"'attempted': ({attempted})"
            "}"
        )
    return f"""long AS (
  SELECT date, ts, document_id, client_info.client_id AS client_id, client_info.app_build AS app_build,
         u.migration_type, u.any_failures, u.failure_reason, u.success_reason, u.duration,
         u.migration_version, u.attempted
  FROM (SELECT *, unnest([{', '.join(items)}]) AS u FROM {src})
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_MIG = _current("mig", "migration_live", "migration_stable")
_BACKFILL = "date <= (SELECT as_of FROM params) - 2"
_LIVE = "date = (SELECT as_of FROM params)"
_ALL = "TRUE"
_YESTERDAY = "date = (SELECT as_of FROM params) - 1"


def _failed_flags() -> str:
    return ", ".join(
        f"coalesce(bool_or(metrics.boolean.migration_{c}_any_failures), false) AS f_{c}" for c in _C
    )


def _failed_count() -> str:
    return " + ".join(f"CAST(f_{c} AS INTEGER)" for c in _C)


def _status(keys: str, where: str, day: bool) -> str:
    day_key = ", date" if day else ""
    return f"""status AS (
  SELECT {keys}{day_key}, date_trunc('minute', min(ts)) AS minute, {_failed_flags()}
  FROM mig WHERE {where} GROUP BY ALL
), scored AS (
  SELECT *, {_failed_count()} AS failed FROM status
)"""


def _outcomes(group: str) -> str:
    return f"""SELECT CAST(minute AS DATE) AS date, minute{group},
  count(*) AS attempts,
  CAST((count(*) FILTER (WHERE failed = 0)) AS BIGINT) AS successes,
  CAST((count(*) FILTER (WHERE failed BETWEEN 1 AND {len(_C) - 1})) AS BIGINT) AS partial_successes,
  CAST((count(*) FILTER (WHERE failed = {len(_C)})) AS BIGINT) AS failures
FROM scored GROUP BY ALL"""


def client_outcomes(where: str, day: bool = False) -> str:
    return _with(_PARAMS, _MIG, _status("client_info.client_id AS client_id", where, day)) + _outcomes("")


def client_outcomes_by_build(where: str, day: bool = False) -> str:
    keys = "client_info.client_id AS client_id, client_info.app_build AS app_build"
    return _with(_PARAMS, _MIG, _status(keys, where, day)) + _outcomes(", app_build")


def component_error_counts(where: str, day: bool = False) -> str:
    counts = ", ".join(
        f"CAST((count(*) FILTER (WHERE f_{c})) AS BIGINT) AS {_SPEC.error_count_column(c)}" for c in _C
    )
    return _with(_PARAMS, _MIG, _status("client_info.client_id AS client_id", where, day)) + (
        f"SELECT CAST(minute AS DATE) AS date, minute, {counts} FROM scored GROUP BY minute"
    )


def component_attempts(where: str, day: bool = False, component: str | None = None) -> str:
    part = "client_id, migration_type" + (", date" if day else "")
    only = f" AND migration_type = '{component}'" if component else ""
    return _with(
        _PARAMS,
        _MIG,
        _long(),
        f"""att AS (
  SELECT client_id, migration_type, date, ts, date_trunc('minute', ts) AS minute,
         coalesce(migration_version, '{_SPEC.default_version}') AS migration_version, any_failures
  FROM long WHERE attempted AND {where}{only}
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY ts, migration_version) AS attempt_number FROM att
)""",
    ) + """SELECT CAST(minute AS DATE) AS date, minute, migration_type, migration_version,
  count(*) AS attempts,
  CAST((count(*) FILTER (WHERE attempt_number > 1)) AS BIGINT) AS retries,
  CAST((count(*) FILTER (WHERE any_failures)) AS BIGINT) AS failures,
  CAST(count(*) - (count(*) FILTER (WHERE any_failures)) AS BIGINT) AS successes
FROM numbered GROUP BY ALL"""


def _decode(code: str, labels: tuple[str, ...]) -> str:
    quoted = ", ".join(f"'{label}'" for label in labels)
    return f"CASE WHEN {code} BETWEEN 1 AND {len(labels)} THEN [{quoted}][{code}] ELSE CAST({code} AS VARCHAR) END"


def reasons(where: str, kind: str) -> str:
    labels = _SPEC.failure_reasons if kind == "failure" else _SPEC.success_reasons
    field = f"{kind}_reason"
    return _with(_PARAMS, _MIG, _long()) + f"""SELECT CAST(minute AS DATE) AS date, minute, migration_type, migration_version,
  {_decode('code', labels)} AS {field}, count
FROM (
  SELECT date_trunc('minute', ts) AS minute, migration_type, migration_version, {field} AS code, count(*) AS count
  FROM long WHERE {field} IS NOT NULL AND {where} GROUP BY ALL
)"""


def _floor(value: str, width: int) -> str:
    return f"({value} - ((({value} % {width}) + {width}) % {width}))"


def component_durations(where: str) -> str:
    return _with(_PARAMS, _MIG, _long()) + f"""SELECT CAST(minute AS DATE) AS date, minute, migration_type, migration_version, bucket, count(*) AS count
FROM (
  SELECT date_trunc('minute', ts) AS minute, migration_type, migration_version, {_floor('duration', 5)} AS bucket
  FROM long WHERE duration IS NOT NULL AND {where}
) GROUP BY ALL"""


def _ping_total() -> str:
    return " + ".join(f"coalesce(metrics.timespan.migration_{c}_total_duration.value, 0)" for c in _C)


def total_durations(where: str, day: bool = False) -> str:
    day_key = ", date" if day else ""
    return _with(_PARAMS, _MIG) + f"""SELECT first_date AS date, {_floor('total', 50)} AS bucket, count(*) AS count
FROM (
  SELECT client_info.client_id AS client_id{day_key}, CAST(min(ts) AS DATE) AS first_date,
         CAST(sum({_ping_total()}) AS BIGINT) AS total
  FROM mig WHERE {where} GROUP BY ALL
) WHERE total > 0 GROUP BY ALL"""


def _segment(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    seg = _SPEC.segment
    return (
        f"{p}normalized_app_name = '{seg.app_name}' AND {p}normalized_os = '{seg.os}' "
        f"AND {p}metadata.uri.app_update_channel = '{seg.channel}'"
    )


def hourly_active_clients(lo: str, hi: str, core: str) -> str:
    """lo/hi are SQL date expressions; core is 'stable' or 'live'."""
    new = f"""new_pings AS (
  SELECT date_trunc('hour', {_utc()}) AS hour, client_info.client_id AS client_id FROM migration_stable
  UNION ALL
  SELECT date_trunc('hour', {_utc()}), client_info.client_id FROM migration_live, params WHERE {_day()} = params.as_of
  UNION ALL
  SELECT date_trunc('hour', {_utc()}), client_info.client_id FROM baseline_stable
  UNION ALL
  SELECT date_trunc('hour', {_utc()}), client_info.client_id FROM baseline_live, params WHERE {_day()} = params.as_of
), migrated AS (
  SELECT hour, count(DISTINCT client_id) AS n FROM new_pings
  WHERE CAST(hour AS DATE) BETWEEN {lo} AND {hi} GROUP BY hour
)"""
    core_filter = f"{_day()} = params.as_of" if core == "live" else "TRUE"
    old = f"""unmigrated AS (
  SELECT date_trunc('hour', {_utc()}) AS hour, count(DISTINCT client_id) AS n FROM core_{core}, params
  WHERE {core_filter} AND {_day()} BETWEEN {lo} AND {hi} AND {_segment()} GROUP BY 1
)"""
    return _with(_PARAMS, new, old) + """SELECT CAST(hour AS DATE) AS date, hour,
  coalesce(migrated.n, 0) AS migrated_client_count,
  coalesce(unmigrated.n, 0) AS unmigrated_client_count,
  coalesce(migrated.n, 0) + coalesce(unmigrated.n, 0) AS client_count
FROM migrated FULL OUTER JOIN unmigrated USING (hour)"""


_AS_OF = "(SELECT as_of FROM params)"

CLIENT_OUTCOMES_BACKFILL = client_outcomes(_BACKFILL)
CLIENT_OUTCOMES_LIVE = client_outcomes(_LIVE)
CLIENT_OUTCOMES_DAY_SCOPE = client_outcomes(_ALL, day=True)
CLIENT_OUTCOMES_BY_BUILD_BACKFILL = client_outcomes_by_build(_BACKFILL)
CLIENT_OUTCOMES_BY_BUILD_LIVE = client_outcomes_by_build(_LIVE)
CLIENT_OUTCOMES_BY_BUILD_DAY_SCOPE = client_outcomes_by_build(_ALL, day=True)
COMPONENT_ERROR_COUNTS_BACKFILL = component_error_counts(_BACKFILL)
COMPONENT_ERROR_COUNTS_LIVE = component_error_counts(_LIVE)
COMPONENT_ERROR_COUNTS_DAY_SCOPE = component_error_counts(_ALL, day=True)
COMPONENT_ATTEMPTS_BACKFILL = component_attempts(_BACKFILL)
COMPONENT_ATTEMPTS_LIVE = component_attempts(_LIVE)
COMPONENT_ATTEMPTS_DAY_SCOPE = component_attempts(_ALL, day=True)
FAILURE_REASONS_BACKFILL = reasons(_BACKFILL, "failure")
FAILURE_REASONS_LIVE = reasons(_LIVE, "failure")
SUCCESS_REASONS_BACKFILL = reasons(_BACKFILL, "success")
SUCCESS_REASONS_LIVE = reasons(_LIVE, "success")
COMPONENT_DURATIONS_BACKFILL = component_durations(_BACKFILL)
COMPONENT_DURATIONS_LIVE = component_durations(_LIVE)
TOTAL_DURATIONS_BACKFILL = total_durations(_BACKFILL)
TOTAL_DURATIONS_LIVE = total_durations(_LIVE)
TOTAL_DURATIONS_DAY_SCOPE = total_durations(_ALL, day=True)
HOURLY_ACTIVE_CLIENTS_BACKFILL = hourly_active_clients("DATE '0001-01-01'", f"{_AS_OF} - 2", "stable")
HOURLY_ACTIVE_CLIENTS_LIVE = hourly_active_clients(_AS_OF, _AS_OF, "live")


def _served(history: str, yesterday: str, today: str) -> str:
    return f"({history})\nUNION ALL\n({yesterday})\nUNION ALL\n({today})"


SERVING_VIEW_CLIENT_OUTCOMES = _served(
    client_outcomes(_BACKFILL), client_outcomes(_YESTERDAY), client_outcomes(_LIVE)
)
COMPONENT_ATTEMPTS_SETTINGS_VIEW = _served(
    component_attempts(_BACKFILL, component="settings"),
    component_attempts(_YESTERDAY, component="settings"),
    component_attempts(_LIVE, component="settings"),
)

# --- Analyses -------------------------------------------------------------------------------

COMPONENT_METRICS_LONG = _with(_PARAMS, _MIG, _long()) + """SELECT date, document_id, ts AS submission_timestamp,
  client_id, app_build, migration_type, any_failures, failure_reason, success_reason, duration, migration_version
FROM long"""

_STATUS_ALL = _status("client_info.client_id AS client_id", _ALL, False)
_OUTCOME = f"CASE WHEN failed = 0 THEN 'success' WHEN failed = {len(_C)} THEN 'failure' ELSE 'partial' END"

CLIENT_MIGRATION_STATUS = _with(_PARAMS, _MIG, _STATUS_ALL) + (
    f"SELECT client_id, minute AS first_minute, failed AS failed_components, {_OUTCOME} AS outcome FROM scored"
)

CLIENT_BUILD_STATUS = _with(
    _PARAMS, _MIG, _status("client_info.client_id AS client_id, client_info.app_build AS app_build", _ALL, False)
) + (
    f"SELECT client_id, app_build, minute AS first_minute, failed AS failed_components, {_OUTCOME} AS outcome FROM scored"
)

COMPONENT_ATTEMPT_NUMBERS = _with(
    _PARAMS,
    _MIG,
    _long(),
    f"""att AS (
  SELECT date, ts, client_id, migration_type,
         coalesce(migration_version, '{_SPEC.default_version}') AS migration_version, any_failures
  FROM long WHERE attempted
)""",
) + """SELECT date, ts AS submission_timestamp, client_id, migration_type, migration_version, any_failures,
  row_number() OVER w AS attempt_number, row_number() OVER w > 1 AS is_retry
FROM att WINDOW w AS (PARTITION BY client_id, migration_type ORDER BY ts, migration_version, any_failures NULLS FIRST)"""

CLIENT_TOTAL_DURATIONS = _with(_PARAMS, _MIG) + f"""SELECT client_info.client_id AS client_id, CAST(min(ts) AS DATE) AS first_date,
  CAST(sum({_ping_total()}) AS BIGINT) AS total_duration, count(*) AS pings
FROM mig GROUP BY ALL"""

_CORE = _current("core", "core_live", "core_stable")

CORE_SEGMENT_HOURLY_CLIENTS = _with(_PARAMS, _CORE) + """SELECT CAST(date_trunc('hour', ts) AS DATE) AS date, date_trunc('hour', ts) AS hour,
  normalized_app_name, normalized_os, metadata.uri.app_update_channel AS app_update_channel,
  count(DISTINCT client_id) AS clients
FROM core GROUP BY ALL"""

_BASE = _current("base", "baseline_live", "baseline_stable")
_SIDES = """new_side AS (
  SELECT ts, client_info.client_id AS client_id FROM mig
  UNION ALL
  SELECT ts, client_info.client_id FROM base
), old_side AS (
  SELECT ts, client_id FROM core WHERE """ + _segment() + """
)"""


def _per_bucket(unit: str, label: str) -> str:
    return f"""n AS (SELECT date_trunc('{unit}', ts) AS {label}, count(DISTINCT client_id) AS n FROM new_side GROUP BY 1),
o AS (SELECT date_trunc('{unit}', ts) AS {label}, count(DISTINCT client_id) AS n FROM old_side GROUP BY 1)"""


DAILY_ACTIVE_CLIENTS = _with(_PARAMS, _MIG, _BASE, _CORE, _SIDES, _per_bucket("day", "day")) + """SELECT CAST(day AS DATE) AS date,
  coalesce(n.n, 0) AS migrated_client_count, coalesce(o.n, 0) AS unmigrated_client_count,
  coalesce(n.n, 0) + coalesce(o.n, 0) AS client_count
FROM n FULL OUTER JOIN o USING (day)"""

CLIENTS_ON_BOTH_APPS = _with(
    _PARAMS,
    _MIG,
    _BASE,
    _CORE,
    _SIDES,
    _per_bucket("hour", "hour"),
    """b AS (
  SELECT hour, count(*) AS n FROM (
    SELECT DISTINCT date_trunc('hour', ts) AS hour, client_id FROM new_side WHERE client_id IS NOT NULL
    INTERSECT
    SELECT DISTINCT date_trunc('hour', ts), client_id FROM old_side WHERE client_id IS NOT NULL
  ) GROUP BY 1
)""",
) + """SELECT CAST(hour AS DATE) AS date, hour, coalesce(n.n, 0) AS new_clients, coalesce(o.n, 0) AS old_clients,
  coalesce(b.n, 0) AS both_clients, coalesce(n.n, 0) + coalesce(o.n, 0) - coalesce(b.n, 0) AS distinct_clients
FROM n FULL OUTER JOIN o USING (hour) LEFT JOIN b USING (hour)"""

MIGRATION_PROGRESS_BY_DAY = _with(
    _PARAMS,
    _MIG,
    _BASE,
    _CORE,
    _SIDES,
    """days AS (
  SELECT CAST(d AS DATE) AS date FROM (
    SELECT unnest(generate_series(
      (SELECT min(CAST(ts AS DATE)) FROM (SELECT ts FROM new_side UNION ALL SELECT ts FROM core)),
      (SELECT as_of FROM params), INTERVAL 1 DAY)) AS d)
), first_new AS (
  SELECT client_id, min(CAST(ts AS DATE)) AS first_date FROM new_side WHERE client_id IS NOT NULL GROUP BY 1
), old_daily AS (
  SELECT DISTINCT CAST(ts AS DATE) AS date, client_id FROM old_side WHERE client_id IS NOT NULL
)""",
) + """SELECT days.date,
  (SELECT count(*) FROM first_new WHERE first_date <= days.date) AS cumulative_migrated_clients,
  (SELECT count(*) FROM old_daily WHERE old_daily.date = days.date) AS old_app_clients,
  (SELECT count(*) FROM old_daily JOIN first_new USING (client_id)
     WHERE old_daily.date = days.date AND first_new.first_date <= days.date) AS old_app_clients_already_migrated
FROM days"""

_COMPONENT_LIST = "SELECT unnest([" + ", ".join(f"'{c}'" for c in _C) + "]) AS migration_type"
_FIRST_DAY = f"DATE '{_SPEC.first_day}'"

TIME_TO_FULL_MIGRATION = _with(
    _PARAMS,
    _MIG,
    _CORE,
    _long(),
    f"""entries AS (
  SELECT client_id, min(CAST(ts AS DATE)) AS entry FROM core
  WHERE client_id IS NOT NULL AND date >= {_FIRST_DAY} AND normalized_app_name = '{_SPEC.segment.app_name}'
    AND normalized_os = '{_SPEC.segment.os}' AND metadata.uri.app_update_channel = '{_SPEC.segment.channel}' GROUP BY 1
), sent AS (
  SELECT DISTINCT client_info.client_id AS client_id, date FROM mig WHERE client_info.client_id IS NOT NULL AND date >= {_FIRST_DAY}
), results AS (
  SELECT sent.client_id, sent.date, migration_type, arg_max(any_failures, (long.ts, any_failures)) AS failed
  FROM sent JOIN long ON long.client_id = sent.client_id AND CAST(long.ts AS DATE) BETWEEN {_FIRST_DAY} AND sent.date AND any_failures IS NOT NULL
  GROUP BY ALL
), done AS (
  SELECT client_id, min(date) AS done FROM sent
  WHERE NOT EXISTS (SELECT 1 FROM results r WHERE r.client_id = sent.client_id AND r.date = sent.date AND r.failed) GROUP BY 1
), clients AS (
  SELECT date_diff('day', entry, coalesce(done, as_of)) AS day, done IS NOT NULL AS migrated
  FROM entries LEFT JOIN done USING (client_id), params WHERE done IS NULL OR done >= entry
), numbers AS (
  SELECT unnest(range(date_diff('day', {_FIRST_DAY}, as_of) + 1)) AS n FROM params
), days AS (
  SELECT n, (SELECT count(*) FROM clients WHERE day >= n) AS at_risk, (SELECT count(*) FROM clients WHERE day = n AND migrated) AS migrated,
    (SELECT count(*) FROM clients WHERE day = n AND NOT migrated) AS censored FROM numbers
)""",
) + """SELECT CAST(n AS INTEGER) AS day_number, at_risk, migrated, censored,
  (SELECT product(CASE WHEN d.at_risk = 0 THEN 1 ELSE 1 - d.migrated / d.at_risk END) FROM days d WHERE d.n <= days.n) AS waiting_share
FROM days"""

ROLLING_ACTIVE_CLIENTS = _with(
    _PARAMS,
    _MIG,
    _BASE,
    _CORE,
    _SIDES,
    f"""active AS (
  SELECT DISTINCT 'new' AS app, client_id, CAST(ts AS DATE) AS day FROM new_side WHERE client_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'old', client_id, CAST(ts AS DATE) FROM old_side WHERE client_id IS NOT NULL
), days AS (
  SELECT app, CAST(d AS DATE) AS date FROM (SELECT unnest(['new', 'old']) AS app),
    (SELECT unnest(generate_series({_FIRST_DAY}, (SELECT as_of FROM params), INTERVAL 1 DAY)) AS d)
)""",
) + f"""SELECT days.app, days.date, count(DISTINCT client_id) FILTER (WHERE day = days.date) AS clients_1d,
  count(DISTINCT client_id) FILTER (WHERE day > days.date - 7) AS clients_7d, count(DISTINCT client_id) AS clients_28d
FROM days LEFT JOIN active ON active.app = days.app AND day BETWEEN greatest({_FIRST_DAY}, days.date - 27) AND days.date GROUP BY ALL"""

FIRST_BAD_BUILD = _with(
    _PARAMS,
    _MIG,
    "flags AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS migration_type, client_info.client_id AS client_id, client_info.app_build AS app_build, ts, "
        f"metrics.boolean.{_SPEC.flag_field(c)} AS failed FROM mig WHERE date >= {_FIRST_DAY}"
        for c in _C
    )
    + ")",
    """firsts AS (
  SELECT * FROM flags WHERE client_id IS NOT NULL AND app_build IS NOT NULL AND failed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY migration_type, client_id ORDER BY ts, length(app_build), app_build, failed DESC) = 1
), splits AS (
  SELECT b.migration_type, b.app_build, count(*) AS n, count(*) FILTER (WHERE failed) AS bad,
    count(*) FILTER (WHERE (length(f.app_build), f.app_build) < (length(b.app_build), b.app_build)) AS clients_before,
    count(*) FILTER (WHERE failed AND (length(f.app_build), f.app_build) < (length(b.app_build), b.app_build)) AS failed_before
  FROM (SELECT DISTINCT migration_type, app_build FROM firsts) b JOIN firsts f USING (migration_type) GROUP BY ALL
), scored AS (
  SELECT *, n - clients_before AS clients_after, bad - failed_before AS failed_after,
    ((bad - failed_before) / (n - clients_before) - failed_before / clients_before)
      / sqrt(bad / n * (1 - bad / n) * (1 / clients_before + 1 / (n - clients_before))) AS z
  FROM splits WHERE clients_before > 0 AND bad > 0 AND bad < n
), best AS (
  SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY migration_type ORDER BY z DESC, length(app_build), app_build) = 1
)""",
) + f"""SELECT migration_type, app_build, clients_before, failed_before, clients_after, failed_after, z,
  coalesce(z > 0 AND (SELECT count(*) FROM scored) * exp(-z * z / 2) / 2 <= 0.01, false) AS alarm
FROM ({_COMPONENT_LIST}) LEFT JOIN best USING (migration_type)"""

STUCK_CLIENTS = _with(_PARAMS, _MIG, _long()) + """SELECT client_id, migration_type, failed_pings, first_failure, last_failure FROM (
  SELECT client_id, migration_type,
    (count(*) FILTER (WHERE any_failures)) AS failed_pings, (count(*) FILTER (WHERE NOT any_failures)) AS passed_pings,
    min(ts) FILTER (WHERE any_failures) AS first_failure, max(ts) FILTER (WHERE any_failures) AS last_failure
  FROM long WHERE client_id IS NOT NULL GROUP BY ALL
) WHERE failed_pings >= 3 AND passed_pings = 0"""

RECOVERED_CLIENTS = _with(
    _PARAMS,
    _MIG,
    _long(),
    """per AS (
  SELECT client_id, migration_type,
    min(ts) FILTER (WHERE any_failures) AS first_failure
  FROM long WHERE client_id IS NOT NULL GROUP BY ALL
), rec AS (
  SELECT p.migration_type, p.client_id,
    EXISTS (SELECT 1 FROM long l WHERE l.client_id = p.client_id AND l.migration_type = p.migration_type
            AND l.any_failures = false AND l.ts > p.first_failure) AS recovered
  FROM per p WHERE p.first_failure IS NOT NULL
)""",
) + f"""SELECT c.migration_type, count(r.client_id) AS failed_clients, CAST((count(*) FILTER (WHERE r.recovered)) AS BIGINT) AS recovered_clients,
  CASE WHEN count(r.client_id) > 0 THEN (count(*) FILTER (WHERE r.recovered)) / count(r.client_id) END AS recovered_share
FROM ({_COMPONENT_LIST}) c LEFT JOIN rec r USING (migration_type) GROUP BY c.migration_type"""

ATTEMPTS_UNTIL_SUCCESS = _with(
    _PARAMS,
    _MIG,
    _long(),
    """att AS (SELECT client_id, migration_type, ts, any_failures FROM long WHERE attempted AND client_id IS NOT NULL),
firsts AS (
  SELECT client_id, migration_type, min(ts) AS t FROM att WHERE any_failures IS DISTINCT FROM true GROUP BY ALL
), needed AS (
  SELECT a.client_id, a.migration_type, count(*) AS attempts_needed
  FROM att a JOIN firsts f USING (client_id, migration_type) WHERE a.ts <= f.t GROUP BY ALL
)""",
) + "SELECT migration_type, attempts_needed, count(*) AS clients FROM needed GROUP BY ALL"

TOP_FAILURE_REASONS = _with(
    _PARAMS,
    _MIG,
    _long(),
    f"""totals AS (
  SELECT migration_type, {_decode('failure_reason', _SPEC.failure_reasons)} AS failure_reason, count(*) AS count
  FROM long WHERE failure_reason IS NOT NULL GROUP BY ALL
)""",
) + """SELECT migration_type, CAST(rank AS INTEGER) AS rank, failure_reason, count FROM (
  SELECT *, row_number() OVER (PARTITION BY migration_type ORDER BY count DESC, failure_reason COLLATE "binary") AS rank FROM totals
) WHERE rank <= 5"""

FAILURE_SHARE_BY_BUILD = _with(_PARAMS, _MIG, _long()) + """SELECT date, app_build, migration_type, count(*) AS attempts,
  CAST((count(*) FILTER (WHERE any_failures)) AS BIGINT) AS failures, (count(*) FILTER (WHERE any_failures)) / count(*) AS failure_share
FROM long WHERE attempted GROUP BY ALL"""

BUILD_ADOPTION = _with(_PARAMS, _MIG) + """SELECT b.date, b.app_build, b.clients, b.clients / d.clients AS share FROM (
  SELECT date, client_info.app_build AS app_build, count(DISTINCT client_info.client_id) AS clients
  FROM mig WHERE client_info.client_id IS NOT NULL GROUP BY ALL
) b JOIN (
  SELECT date, count(DISTINCT client_info.client_id) AS clients FROM mig WHERE client_info.client_id IS NOT NULL GROUP BY ALL
) d USING (date)"""

CHATTY_CLIENTS = _with(_PARAMS, _MIG) + """SELECT c.date, CAST(c.rank AS INTEGER) AS rank, c.client_id, c.pings, c.pings / d.n AS share FROM (
  SELECT date, client_id, pings,
    row_number() OVER (PARTITION BY date ORDER BY pings DESC, client_id COLLATE "binary") AS rank
  FROM (SELECT date, client_info.client_id AS client_id, count(*) AS pings FROM mig
        WHERE client_info.client_id IS NOT NULL GROUP BY ALL)
) c JOIN (SELECT date, count(*) AS n FROM mig GROUP BY ALL) d USING (date) WHERE c.rank <= 10"""


def _audit(tier: str) -> str:
    unknown_f = " + ".join(
        f"CAST(metrics.counter.migration_{c}_failure_reason IS NOT NULL AND metrics.counter.migration_{c}_failure_reason NOT BETWEEN 1 AND {len(_SPEC.failure_reasons)} AS INTEGER)"
        for c in _C
    )
    unknown_s = " + ".join(
        f"CAST(metrics.counter.migration_{c}_success_reason IS NOT NULL AND metrics.counter.migration_{c}_success_reason NOT BETWEEN 1 AND {len(_SPEC.success_reasons)} AS INTEGER)"
        for c in _C
    )
    negative = " + ".join(
        f"CAST(coalesce(metrics.timespan.migration_{c}_total_duration.value < 0, false) AS INTEGER)" for c in _C
    )
    return f"""SELECT '{tier}' AS tier, {_day()} AS date, count(*) AS pings,
  count(*) - count(DISTINCT document_id) AS repeated_ids,
  CAST((count(*) FILTER (WHERE client_info.client_id IS NULL)) AS BIGINT) AS null_client,
  CAST((count(*) FILTER (WHERE metrics IS NULL)) AS BIGINT) AS null_metrics,
  CAST(sum(coalesce({unknown_f}, 0)) AS BIGINT) AS unknown_failure_codes,
  CAST(sum(coalesce({unknown_s}, 0)) AS BIGINT) AS unknown_success_codes,
  CAST(sum({negative}) AS BIGINT) AS negative_durations
FROM migration_{tier} GROUP BY ALL"""


PING_QUALITY_AUDIT = _audit("stable") + "\nUNION ALL\n" + _audit("live")

VERSION_FAILURE_TREND = _with(_PARAMS, _MIG, _long()) + f"""SELECT date, migration_type,
  coalesce(migration_version, '{_SPEC.default_version}') AS migration_version, count(*) AS attempts,
  count(*) FILTER (WHERE any_failures) AS failures,
  (count(*) FILTER (WHERE any_failures)) / count(*) AS failure_share
FROM long WHERE attempted GROUP BY ALL"""

RECOVERY_LATENCY = _with(
    _PARAMS,
    _MIG,
    _long(),
    """firsts AS (
  SELECT client_id, migration_type, min(ts) FILTER (WHERE any_failures) AS first_failure
  FROM long WHERE client_id IS NOT NULL GROUP BY ALL
), recovered AS (
  SELECT f.client_id, f.migration_type, f.first_failure, min(l.ts) AS first_pass
  FROM firsts f JOIN long l
    ON l.client_id = f.client_id AND l.migration_type = f.migration_type
   AND l.any_failures = false AND l.ts > f.first_failure
  GROUP BY ALL
)""",
) + """SELECT migration_type, (epoch_us(first_pass) - epoch_us(first_failure)) // 3600000000 AS latency_hours,
  count(*) AS clients
FROM recovered GROUP BY ALL"""


_ROLLOUT = f"date >= DATE '{_SPEC.first_day}'"
_PINGS = f"""WITH {_PARAMS},
{_current('m', 'migration_live', 'migration_stable')},
{_current('b', 'baseline_live', 'baseline_stable')},
{_current('c', 'core_live', 'core_stable')},
mig AS (SELECT date, client_info.client_id AS client, metrics FROM m WHERE {_ROLLOUT} AND client_info.client_id IS NOT NULL),
act AS (SELECT DISTINCT date, client_info.client_id AS client FROM b WHERE {_ROLLOUT} AND client_info.client_id IS NOT NULL)"""


def _any_failed(c: str) -> str:
    return f"coalesce(bool_or(metrics.boolean.{_SPEC.flag_field(c)}), false)"


ROLLOUT_FUNNEL = f"""{_PINGS},
old AS (
  SELECT client_id AS client, max(date) AS last_old_date FROM c
  WHERE {_ROLLOUT} AND client_id IS NOT NULL AND normalized_app_name = '{_SPEC.segment.app_name}'
    AND normalized_os = '{_SPEC.segment.os}' AND metadata.uri.app_update_channel = '{_SPEC.segment.channel}'
  GROUP BY 1
),
status AS (SELECT client, {' OR '.join(_any_failed(c) for c in _C)} AS failed FROM mig GROUP BY 1)
SELECT last_old_date, count(*),
  count(*) FILTER (failed IS NOT NULL OR client IN (SELECT client FROM act)),
  count(failed), count(*) FILTER (NOT failed),
  count(*) FILTER (failed IS NULL AND client NOT IN (SELECT client FROM act))
FROM old LEFT JOIN status USING (client) GROUP BY 1"""

RETENTION_AFTER_MIGRATION = f"""{_PINGS},
firsts AS (SELECT client, min(date) AS cohort_date FROM mig GROUP BY 1),
cohorts AS (
  SELECT client, cohort_date, {' + '.join(f'CAST({_any_failed(c)} AS INT)' for c in _C)} AS failed
  FROM mig JOIN firsts USING (client) WHERE date = cohort_date GROUP BY ALL
),
named AS (SELECT *, CASE failed WHEN 0 THEN 'success' WHEN {len(_C)} THEN 'failure' ELSE 'partial' END AS outcome FROM cohorts),
days AS (SELECT named.*, unnest(range(0, datediff('day', cohort_date, as_of) + 1)) AS day_number FROM named, params)
SELECT cohort_date, outcome, day_number, count(*), count(act.client), count(act.client) / count(*)
FROM days LEFT JOIN act ON act.client = days.client AND act.date = cohort_date + CAST(day_number AS INT)
GROUP BY 1, 2, 3"""

FAILURE_REASON_SURGES = f"""{_PINGS},
reasons AS ({' UNION ALL '.join(f"SELECT date, client, '{c}' AS kind, metrics.counter.{_SPEC.failure_field(c)} AS code FROM mig" for c in _C)}),
counts AS (
  SELECT date, kind, CASE WHEN code BETWEEN 1 AND {len(_SPEC.failure_reasons)} THEN {list(_SPEC.failure_reasons)}[code] ELSE CAST(code AS VARCHAR) END AS reason,
    count(DISTINCT client) AS clients
  FROM reasons WHERE code IS NOT NULL GROUP BY 1, 2, 3
),
totals AS (SELECT date, count(DISTINCT client) AS clients FROM mig GROUP BY 1),
shares AS (
  SELECT c.*, c.clients / t.clients AS share,
    coalesce((SELECT sum(p.clients) FROM counts p WHERE p.kind = c.kind AND p.reason = c.reason AND p.date BETWEEN c.date - 7 AND c.date - 1), 0)
      / (SELECT sum(p.clients) FROM totals p WHERE p.date BETWEEN c.date - 7 AND c.date - 1) AS previous,
    NOT EXISTS (SELECT 1 FROM counts p WHERE p.kind = c.kind AND p.reason = c.reason AND p.date < c.date) AS is_new
  FROM counts c JOIN totals t USING (date)
)
SELECT date, kind, reason, clients, share, previous, share / nullif(previous, 0), is_new FROM shares"""

FAILING_COMPONENT_PAIRS = f"""{_PINGS},
flags AS ({' UNION ALL '.join(f"SELECT client, '{c}' AS kind, bool_or(metrics.boolean.{_SPEC.flag_field(c)}) AS failed FROM mig GROUP BY 1" for c in _C)}),
kinds AS (SELECT unnest({list(_C)}) AS kind),
pairs AS (SELECT a.kind AS a, b.kind AS b FROM kinds a, kinds b WHERE a.kind < b.kind),
joined AS (
  SELECT a.kind AS a, b.kind AS b, a.failed AS fa, b.failed AS fb FROM flags a JOIN flags b USING (client)
  WHERE a.kind < b.kind AND a.failed IS NOT NULL AND b.failed IS NOT NULL
)
SELECT a, b, count(fa), count(*) FILTER (fa), count(*) FILTER (fb), count(*) FILTER (fa AND fb),
  count(*) FILTER (fa AND fb) * count(fa) / nullif(count(*) FILTER (fa) * count(*) FILTER (fb), 0)
FROM pairs LEFT JOIN joined USING (a, b) GROUP BY 1, 2"""

_OLD_APP = "normalized_app_name, normalized_os, metadata.uri.app_update_channel"
OUTCOMES_BY_LAST_OLD_APP = f"""{_PINGS},
clients AS (
  SELECT client_info.client_id AS client, min(ts) AS start, {' + '.join(f'CAST({_any_failed(c)} AS INT)' for c in _C)} AS failed
  FROM m WHERE {_ROLLOUT} AND client_info.client_id IS NOT NULL GROUP BY 1
),
old AS (SELECT client_id AS client, ts, ({', '.join(f"coalesce('a' || {f}, 'b')" for f in _OLD_APP.split(', '))}) AS place, {_OLD_APP} FROM c WHERE {_ROLLOUT}),
origins AS (
  SELECT clients.*, epoch_us(start) - epoch_us(ts) AS gap, normalized_app_name AS app, normalized_os AS os, app_update_channel AS channel,
    row_number() OVER (PARTITION BY clients.client ORDER BY ts DESC, place) AS n
  FROM clients LEFT JOIN old ON old.client = clients.client AND ts <= start
),
ranked AS (SELECT *, cume_dist() OVER (PARTITION BY gap IS NULL, app, os, channel ORDER BY gap) AS part FROM origins WHERE n = 1)
SELECT gap IS NOT NULL, app, os, channel, count(*), count(*) FILTER (failed = 0), count(*) FILTER (failed BETWEEN 1 AND {len(_C) - 1}),
  count(*) FILTER (failed = {len(_C)}), min(gap) FILTER (part >= 0.5)
FROM ranked GROUP BY ALL"""

RETURNS_TO_OLD_APP = f"""{_PINGS},
firsts AS (SELECT client, min(date) AS start FROM mig GROUP BY 1),
old AS (
  SELECT DISTINCT client_id AS client, date FROM c WHERE normalized_app_name = '{_SPEC.segment.app_name}'
    AND normalized_os = '{_SPEC.segment.os}' AND metadata.uri.app_update_channel = '{_SPEC.segment.channel}'
),
flags AS ({' UNION ALL '.join(f"SELECT client, start, '{c}' AS kind, bool_or(metrics.boolean.{_SPEC.flag_field(c)}) AS failed FROM mig JOIN firsts USING (client) WHERE date = start GROUP BY 1, 2" for c in _C)}),
watched AS (
  SELECT kind, failed, EXISTS (SELECT 1 FROM old WHERE old.client = flags.client AND old.date BETWEEN start + 1 AND start + 7) AS back
  FROM flags, params WHERE start <= as_of - 7
),
counts AS (
  SELECT kind, count(*) FILTER (failed) AS f, count(*) FILTER (failed AND back) AS fb, count(*) FILTER (NOT failed) AS p, count(*) FILTER (NOT failed AND back) AS pb
  FROM (SELECT unnest({list(_C)}) AS kind) LEFT JOIN watched USING (kind) GROUP BY 1
)
SELECT kind, f, fb, p, pb, fb / nullif(f, 0) / nullif(pb / nullif(p, 0), 0) FROM counts"""

SLOWER_COMPONENT_VERSIONS = _with(
    _PARAMS,
    _MIG,
    _long(),
    f"""durations AS (SELECT migration_type AS kind, migration_version AS version, duration, count(*) AS n FROM long WHERE {_ROLLOUT} AND duration IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT a.kind, a.version, sum(a.n * b.n * CASE WHEN a.duration > b.duration THEN 2 WHEN a.duration = b.duration THEN 1 ELSE 0 END) / sum(a.n * b.n) / 2 AS share
  FROM durations a JOIN durations b ON a.kind = b.kind AND a.version IS DISTINCT FROM b.version GROUP BY 1, 2
),
ranked AS (SELECT migration_type AS kind, migration_version AS version, duration, cume_dist() OVER (PARTITION BY migration_type, migration_version ORDER BY duration) AS part FROM long WHERE {_ROLLOUT} AND duration IS NOT NULL),
versions AS (SELECT kind, version, count(*) AS pings, min(duration) FILTER (part >= 0.5) AS median FROM ranked GROUP BY 1, 2)""",
) + """SELECT v.kind, v.version, pings, CAST(sum(pings) OVER (PARTITION BY v.kind) - pings AS BIGINT), median, share
FROM versions v LEFT JOIN pairs p ON p.kind = v.kind AND p.version IS NOT DISTINCT FROM v.version"""

FAILURE_REASON_SETS = f"""{_PINGS},
coded AS (SELECT DISTINCT client, [{', '.join(f"metrics.counter.{_SPEC.failure_field(c)}" for c in _C)}] AS codes FROM mig),
named AS (
  SELECT client, list_filter(list_transform(codes, lambda code, i: {list(_C)}[i] || ':' ||
    CASE WHEN code BETWEEN 1 AND {len(_SPEC.failure_reasons)} THEN {list(_SPEC.failure_reasons)}[code] ELSE CAST(code AS VARCHAR) END), lambda x: x IS NOT NULL) AS items FROM coded
),
subsets AS (
  SELECT DISTINCT client, list_sort(list_filter(items, lambda x, i: (mask >> (i - 1)) & 1 = 1)) AS items
  FROM (SELECT client, items, unnest(range(1, 1 << len(items))) AS mask FROM named WHERE len(items) > 0)
),
counts AS (SELECT items, count(*) AS clients, (SELECT count(DISTINCT client) FROM subsets) AS n FROM subsets GROUP BY 1),
frequent AS (SELECT * FROM counts WHERE clients * 100 >= n),
chances AS (
  SELECT f.items, product(s.clients / s.n) AS chance FROM (SELECT items, unnest(items) AS item FROM frequent) f JOIN frequent s ON s.items = [f.item] GROUP BY 1
)
SELECT array_to_string(items, ' + '), len(items), clients, clients / n, clients / n / chance FROM frequent JOIN chances USING (items) WHERE len(items) > 1"""

FAILURE_ALERTS = _with(_PARAMS, _MIG, _long()) + f"""SELECT client_id, migration_type, min(ts), list_sort(list(ts))[3], max(ts), count(*), recovered_at FROM (
  SELECT *, min(CASE WHEN NOT failed THEN ts END) OVER (PARTITION BY client_id, migration_type ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS recovered_at
  FROM (SELECT client_id, migration_type, ts, bool_or(any_failures) AS failed FROM long WHERE {_LIVE} AND client_id IS NOT NULL AND any_failures IS NOT NULL GROUP BY 1, 2, 3)
) WHERE failed GROUP BY client_id, migration_type, recovered_at HAVING count(*) >= 3"""

_LOGGED = ("migration_live", "baseline_live", "core_live", "migration_stable")
LATE_PING_LAG = f"""WITH pings AS (
  {' UNION ALL '.join(f"SELECT '{t}' AS source, document_id, min({_utc()}) AS submitted FROM {t} GROUP BY 2" for t in _LOGGED)}
),
landed AS (SELECT source, document_id, min({_utc('landed_at')}) AS landed FROM ping_landings GROUP BY 1, 2),
lags AS (
  SELECT source, CAST(submitted AS DATE) AS date, landed, epoch_us(landed) - epoch_us(submitted) AS lag
  FROM pings LEFT JOIN landed USING (source, document_id)
),
ranked AS (SELECT *, cume_dist() OVER (PARTITION BY source, date, lag IS NULL ORDER BY lag) AS part FROM lags)
SELECT source, date, count(*), count(lag), min(lag) FILTER (part >= 0.5), min(lag) FILTER (part >= 0.9), min(lag) FILTER (part >= 0.99),
  max(lag), count(*) FILTER (landed >= date + INTERVAL 1 DAY + INTERVAL 320 MINUTE), max(datediff('day', date, CAST(landed AS DATE)))
FROM ranked GROUP BY 1, 2"""

DEDUPLICATE_PINGS = " UNION ALL ".join(
    f"""SELECT '{kind}' AS ping_type, document_id, count(*), bool_or(stable), bool_or(NOT stable), count(DISTINCT content) > 1
FROM (SELECT document_id, s AS content, true AS stable FROM {kind}_stable s UNION ALL SELECT document_id, l, false FROM {kind}_live l)
GROUP BY document_id"""
    for kind in ("migration", "baseline", "core")
)
