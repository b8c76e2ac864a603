"""Reference SQL for the batch queries, in DuckDB's dialect, over the same tables.

Each constant states what one query of :mod:`mimeaccord.plans.queries` returns, with the
tables registered as views under their own names. The formulation differs on purpose
from the Spark plans (window ranking and self-joins instead of stamped maxima and
conditional counts), so that tests comparing the two check the semantics, not the code.
"""

# Shared steps: prepared lines, records, the last compared record per path and tool,
# and the verdict table.
_BASE = """
WITH prepared AS (
  SELECT run_id, file_name, line_no, received_at, line,
         rtrim(CASE WHEN ends_with(l1, chr(13)) THEN left(l1, length(l1) - 1) ELSE l1 END, chr(9)) AS p
  FROM (SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l1
        FROM ident_lines)
), split_lines AS (
  SELECT *, string_split(p, chr(9)) AS c FROM prepared
), records AS (
  SELECT run_id, file_name, line_no, received_at, c[1] AS path, c[2] AS tool, c[3] AS property, c[4] AS result
  FROM split_lines WHERE len(c) = 4
), compared AS (
  SELECT * FROM records WHERE property = 'mime' AND tool IN ('droid', 'unixfile', 'tika')
), latest AS (
  SELECT path, tool, result FROM compared
  QUALIFY row_number() OVER (PARTITION BY path, tool
                             ORDER BY received_at DESC, run_id DESC, file_name DESC, line_no DESC) = 1
), verdicts AS (
  SELECT p.path,
         (SELECT l.result FROM latest l WHERE l.path = p.path AND l.tool = 'droid') AS droid,
         (SELECT l.result FROM latest l WHERE l.path = p.path AND l.tool = 'unixfile') AS unixfile,
         (SELECT l.result FROM latest l WHERE l.path = p.path AND l.tool = 'tika') AS tika
  FROM (SELECT DISTINCT path FROM latest) p
), pairs AS (
  SELECT * FROM (VALUES ('droid', 'unixfile', 'droid-unixfile', 1), ('droid', 'tika', 'droid-tika', 2),
                        ('unixfile', 'tika', 'unixfile-tika', 3)) t(a, b, pair, pos)
), markers AS (
  SELECT x.path, p.pair, x.result, p.pos
  FROM latest x JOIN latest y ON x.path = y.path AND x.result = y.result
  JOIN pairs p ON x.tool = p.a AND y.tool = p.b
)
"""

AGREEMENT_COUNTS_SQL = _BASE + "SELECT pair, count(*) AS n FROM markers GROUP BY pair"

PARSE_RECORDS_SQL = _BASE + "SELECT run_id, file_name, line_no, path, tool, property, result FROM records"

RECORDS_SQL = _BASE + "SELECT run_id, file_name, line_no, received_at, path, tool, property, result FROM records"

FILTER_PROPERTY_SQL = _BASE + (
    "SELECT run_id, file_name, line_no, path, tool, property, result FROM records WHERE property = 'mime'"
)

FILTER_TOOLS_SQL = _BASE + (
    "SELECT run_id, file_name, line_no, path, tool, property, result FROM records "
    "WHERE tool IN ('droid', 'unixfile', 'tika')"
)

EXTRACT_KEY_SQL = (
    "SELECT run_id, file_name, line_no, "
    "CASE WHEN strpos(l, chr(9)) = 0 THEN l ELSE left(l, strpos(l, chr(9)) - 1) END AS key, "
    "CAST(1 AS BIGINT) AS n "
    "FROM (SELECT run_id, file_name, line_no, "
    "CASE WHEN ends_with(l1, chr(13)) THEN left(l1, length(l1) - 1) ELSE l1 END AS l "
    "FROM (SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l1 "
    "FROM ident_lines))"
)

COUNT_BY_KEY_SQL = (
    "SELECT key, count(*) AS n FROM ("
    + EXTRACT_KEY_SQL
    + ") GROUP BY key"
)

SORTED_REPORT_SQL = COUNT_BY_KEY_SQL + " ORDER BY key"

WRITE_TSV_SQL = (
    "SELECT key || chr(9) || CAST(n AS VARCHAR) AS line FROM (" + COUNT_BY_KEY_SQL + ")"
)

LATEST_RESULT_SQL = _BASE + "SELECT path, tool, result FROM latest"

PIVOT_VERDICTS_SQL = _BASE + "SELECT path, droid, unixfile, tika FROM verdicts"

AGREE_DROID_UNIXFILE_SQL = _BASE + "SELECT path, droid, unixfile FROM verdicts WHERE droid = unixfile"

AGREE_DROID_TIKA_SQL = _BASE + "SELECT path, droid, tika FROM verdicts WHERE droid = tika"

AGREE_UNIXFILE_TIKA_SQL = _BASE + "SELECT path, unixfile, tika FROM verdicts WHERE unixfile = tika"

AGREEMENT_MARKERS_SQL = _BASE + "SELECT pair, CAST(1 AS BIGINT) AS n FROM markers"

AGREEMENT_RATE_BY_PAIR_SQL = _BASE + """
SELECT p.pair, count(*) AS both_n,
       count(*) FILTER (WHERE x.result = y.result) AS agree_n,
       CAST(count(*) FILTER (WHERE x.result = y.result) AS DOUBLE) / count(*) AS rate
FROM latest x JOIN latest y ON x.path = y.path JOIN pairs p ON x.tool = p.a AND y.tool = p.b
GROUP BY p.pair
"""

AGREEMENT_BY_RESULT_SQL = _BASE + "SELECT pair, result, count(*) AS n FROM markers GROUP BY pair, result"

DISAGREEMENT_MATRIX_SQL = _BASE + """
SELECT p.pair, x.result AS result_a, y.result AS result_b, count(*) AS n
FROM latest x JOIN latest y ON x.path = y.path AND x.result <> y.result
JOIN pairs p ON x.tool = p.a AND y.tool = p.b
GROUP BY p.pair, x.result, y.result
"""

VERDICT_COMBINATIONS_SQL = _BASE + "SELECT droid, unixfile, tika, count(*) AS n FROM verdicts GROUP BY ALL"

FILE_AGREEMENT_LABELS_SQL = _BASE + """
SELECT v.path, coalesce(list(m.pair ORDER BY m.pos) FILTER (WHERE m.pair IS NOT NULL), []) AS pairs
FROM verdicts v LEFT JOIN markers m ON v.path = m.path
GROUP BY v.path
"""

MARKER_COUNT_HISTOGRAM_SQL = _BASE + """
SELECT CAST(k AS INTEGER) AS agreeing_pairs, count(*) AS n
FROM (SELECT v.path, count(m.pair) AS k FROM verdicts v LEFT JOIN markers m ON v.path = m.path GROUP BY v.path)
GROUP BY k
"""

TOOL_RESULT_DISTRIBUTION_SQL = _BASE + "SELECT tool, result, count(*) AS n FROM latest GROUP BY tool, result"

TOP_RESULTS_PER_TOOL_SQL = _BASE + """
SELECT tool, CAST(rk AS INTEGER) AS rank, result, n FROM (
  SELECT tool, result, n, row_number() OVER (PARTITION BY tool ORDER BY n DESC, result ASC) AS rk
  FROM (SELECT tool, result, count(*) AS n FROM latest GROUP BY tool, result))
WHERE rk <= 5
"""

TOOL_COVERAGE_SQL = _BASE + """
SELECT t.tool,
       (SELECT count(*) FROM latest l WHERE l.tool = t.tool) AS with_verdict,
       (SELECT count(*) FROM verdicts) - (SELECT count(*) FROM latest l WHERE l.tool = t.tool) AS without_verdict
FROM (VALUES ('droid'), ('unixfile'), ('tika')) t(tool)
"""

FILES_MISSING_VERDICT_SQL = _BASE + """
SELECT path, list_filter([CASE WHEN droid IS NULL THEN 'droid' END, CASE WHEN unixfile IS NULL THEN 'unixfile' END,
                          CASE WHEN tika IS NULL THEN 'tika' END], lambda x: x IS NOT NULL) AS missing
FROM verdicts WHERE droid IS NULL OR unixfile IS NULL OR tika IS NULL
"""

DISAGREEING_FILES_SQL = _BASE + """
SELECT path, droid, unixfile, tika FROM verdicts v
WHERE (CAST(droid IS NOT NULL AS INT) + CAST(unixfile IS NOT NULL AS INT) + CAST(tika IS NOT NULL AS INT)) >= 2
  AND NOT EXISTS (SELECT 1 FROM markers m WHERE m.path = v.path)
"""

NEAR_AGREEMENTS_SQL = _BASE + """
SELECT p.pair, count(*) AS n
FROM latest x JOIN latest y ON x.path = y.path AND x.result <> y.result
JOIN pairs p ON x.tool = p.a AND y.tool = p.b
WHERE translate(trim(split_part(x.result, ';', 1), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    = translate(trim(split_part(y.result, ';', 1), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY p.pair
"""

CONFLICTING_RESULTS_SQL = _BASE + """
SELECT c.path, c.tool, CAST(count(DISTINCT c.result) AS BIGINT) AS n_distinct,
       list_sort(list(DISTINCT c.result)) AS results, any_value(l.result) AS latest
FROM compared c JOIN latest l ON c.path = l.path AND c.tool = l.tool
GROUP BY c.path, c.tool
HAVING count(DISTINCT c.result) >= 2
"""

LATEST_STATEMENTS_SQL = _BASE + """
SELECT path, tool, property, result, received_at FROM records
QUALIFY row_number() OVER (PARTITION BY path, tool, property
                           ORDER BY received_at DESC, run_id DESC, file_name DESC, line_no DESC) = 1
"""

VERDICTS_AS_OF_SQL = (
    _BASE.replace("FROM ident_lines", "FROM ident_lines WHERE received_at < TIMESTAMPTZ '2024-09-01 00:00:00+00'")
    + "SELECT path, droid, unixfile, tika FROM verdicts"
)

_PER_RUN = """
, run_latest AS (
  SELECT run_id, path, tool, result FROM compared
  QUALIFY row_number() OVER (PARTITION BY run_id, path, tool ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
), run_markers AS (
  SELECT x.run_id, x.path, p.pair FROM run_latest x
  JOIN run_latest y ON x.run_id = y.run_id AND x.path = y.path AND x.result = y.result
  JOIN pairs p ON x.tool = p.a AND y.tool = p.b
)
"""

AGREEMENT_COUNTS_BY_RUN_SQL = _BASE + _PER_RUN + "SELECT run_id, pair, count(*) AS n FROM run_markers GROUP BY run_id, pair"

AGREEMENT_COUNTS_BY_TOOL_VERSIONS_SQL = _BASE + _PER_RUN + """
SELECT r.tool_versions, m.pair, count(*) AS n
FROM run_markers m LEFT JOIN ident_runs r ON m.run_id = r.run_id
GROUP BY r.tool_versions, m.pair
"""

_BY_GROUP = """
, grouped AS (
  SELECT {group_expr} AS grp, c.* FROM compared c {group_join}
), group_latest AS (
  SELECT grp, path, tool, result FROM grouped
  QUALIFY row_number() OVER (PARTITION BY grp, path, tool
                             ORDER BY received_at DESC, run_id DESC, file_name DESC, line_no DESC) = 1
)
SELECT x.grp AS {group_name}, p.pair, count(*) AS n
FROM group_latest x JOIN group_latest y
  ON x.grp IS NOT DISTINCT FROM y.grp AND x.path = y.path AND x.result = y.result
JOIN pairs p ON x.tool = p.a AND y.tool = p.b
GROUP BY x.grp, p.pair
"""

AGREEMENT_COUNTS_BY_CONTAINER_SQL = _BASE + _BY_GROUP.format(
    group_expr="r.container_id",
    group_join="LEFT JOIN ident_runs r ON c.run_id = r.run_id",
    group_name="container_id",
)

AGREEMENT_COUNTS_BY_COLLECTION_SQL = _BASE + _BY_GROUP.format(
    group_expr="k.collection",
    group_join="LEFT JOIN ident_runs r ON c.run_id = r.run_id LEFT JOIN containers k ON r.container_id = k.container_id",
    group_name="collection",
)

AGREEMENT_COUNTS_BY_FORMAT_SQL = _BASE + _BY_GROUP.format(
    group_expr="k.container_format",
    group_join="LEFT JOIN ident_runs r ON c.run_id = r.run_id LEFT JOIN containers k ON r.container_id = k.container_id",
    group_name="container_format",
)

VERDICTS_ENRICHED_SQL = _BASE + """
, last_run AS (
  SELECT path, run_id FROM compared
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, run_id DESC, file_name DESC, line_no DESC) = 1
)
SELECT v.path, v.droid, v.unixfile, v.tika, r.container_id, k.collection
FROM verdicts v JOIN last_run l ON v.path = l.path
LEFT JOIN ident_runs r ON l.run_id = r.run_id
LEFT JOIN containers k ON r.container_id = k.container_id
"""

RERUN_CHANGES_SQL = _BASE + """
, run_latest AS (
  SELECT c.run_id, c.path, c.tool, c.result, r.started_at FROM compared c JOIN ident_runs r ON c.run_id = r.run_id
  QUALIFY row_number() OVER (PARTITION BY c.run_id, c.path, c.tool
                             ORDER BY c.received_at DESC, c.file_name DESC, c.line_no DESC) = 1
), seq AS (
  SELECT path, tool, run_id, result,
         lag(run_id) OVER (PARTITION BY path, tool ORDER BY started_at, run_id) AS run_before,
         lag(result) OVER (PARTITION BY path, tool ORDER BY started_at, run_id) AS before
  FROM run_latest
)
SELECT path, tool, run_before, run_id AS run_after, before, result AS after
FROM seq WHERE run_before IS NOT NULL AND before <> result
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT run_id, file_name, count(DISTINCT line_no) AS distinct_lines, count(*) AS rows,
       count(*) - count(DISTINCT line_no) AS extra_rows
FROM ident_lines GROUP BY run_id, file_name HAVING count(*) > count(DISTINCT line_no)
"""

RUN_DELIVERY_SUMMARY_SQL = """
SELECT l.run_id, count(DISTINCT l.file_name) AS files, count(DISTINCT (l.file_name, l.line_no)) AS lines,
       count(*) AS rows, min(l.received_at) AS first_received, max(l.received_at) AS last_received,
       CASE WHEN any_value(r.finished_at) IS NULL THEN NULL
            ELSE count(DISTINCT l.file_name) FILTER (WHERE l.received_at > r.finished_at) END AS late_files
FROM ident_lines l LEFT JOIN ident_runs r ON l.run_id = r.run_id
GROUP BY l.run_id
"""

UNREGISTERED_RUNS_SQL = """
SELECT run_id, count(*) AS rows, count(DISTINCT file_name) AS files
FROM ident_lines WHERE run_id NOT IN (SELECT run_id FROM ident_runs)
GROUP BY run_id
"""

CONTAINER_COMPLETENESS_SQL = _BASE + """
, identified AS (
  SELECT r.container_id, count(DISTINCT x.path) AS n
  FROM records x JOIN ident_runs r ON x.run_id = r.run_id GROUP BY r.container_id
)
SELECT k.container_id, k.declared_members, coalesce(i.n, 0) AS identified_files,
       CAST(k.declared_members AS BIGINT) - coalesce(i.n, 0) AS gap
FROM containers k LEFT JOIN identified i ON k.container_id = i.container_id
"""

PROPERTY_INVENTORY_SQL = _BASE + """
SELECT tool, property, count(*) AS records, count(DISTINCT path) AS paths
FROM (SELECT DISTINCT run_id, file_name, line_no, path, tool, property, result FROM records)
GROUP BY tool, property
"""

UNREGISTERED_TOOLS_SQL = _BASE + """
SELECT tool, count(*) AS records, count(DISTINCT path) AS paths
FROM (SELECT DISTINCT run_id, file_name, line_no, path, tool, property, result FROM records)
WHERE tool NOT IN (SELECT tool FROM tool_registry)
GROUP BY tool
"""

REJECTED_FIELD_COUNTS_SQL = _BASE + """
SELECT CAST(len(c) AS INTEGER) AS fields, count(*) AS n
FROM (SELECT DISTINCT run_id, file_name, line_no, c FROM split_lines) WHERE len(c) <> 4
GROUP BY len(c)
"""

DAILY_AGREEMENT_COUNTS_SQL = _BASE + """
, days AS (
  SELECT CAST(d AS DATE) AS day FROM (
    SELECT unnest(generate_series(min(CAST(timezone('UTC', received_at) AS DATE)),
                                  max(CAST(timezone('UTC', received_at) AS DATE)), INTERVAL 1 DAY)) AS d
    FROM ident_lines)
), as_of AS (
  SELECT d.day, c.path, c.tool, c.result FROM days d
  JOIN compared c ON CAST(timezone('UTC', c.received_at) AS DATE) <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, c.path, c.tool
                             ORDER BY c.received_at DESC, c.run_id DESC, c.file_name DESC, c.line_no DESC) = 1
)
SELECT x.day, p.pair, count(*) AS n
FROM as_of x JOIN as_of y ON x.day = y.day AND x.path = y.path AND x.result = y.result
JOIN pairs p ON x.tool = p.a AND y.tool = p.b
GROUP BY x.day, p.pair
"""

AGREEMENT_REPORT_SQL = AGREEMENT_COUNTS_SQL + " ORDER BY pair"

APPROX_DISTINCT_FILES_SQL = _BASE + "SELECT CAST(count(DISTINCT path) AS DOUBLE) AS files FROM records"

APPROX_AGREEMENT_COUNTS_SQL = _BASE + "SELECT pair, CAST(count(*) AS DOUBLE) AS n FROM markers GROUP BY pair"

_ANY_TOOLS = """
WITH prepared AS (
  SELECT run_id, file_name, line_no, received_at,
         rtrim(CASE WHEN ends_with(l1, chr(13)) THEN left(l1, length(l1) - 1) ELSE l1 END, chr(9)) AS p
  FROM (SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l1
        FROM ident_lines)
), records AS (
  SELECT run_id, file_name, line_no, received_at, c[1] AS path, c[2] AS tool, c[3] AS property, c[4] AS result
  FROM (SELECT *, string_split(p, chr(9)) AS c FROM prepared) WHERE len(c) = 4
), tools AS (
  SELECT * FROM (VALUES {tools}) t(tool, pos)
), latest AS (
  SELECT r.path, r.tool, r.result, t.pos FROM records r JOIN tools t ON r.tool = t.tool
  WHERE r.property = '{prop}'
  QUALIFY row_number() OVER (PARTITION BY r.path, r.tool
                             ORDER BY r.received_at DESC, r.run_id DESC, r.file_name DESC, r.line_no DESC) = 1
)
SELECT x.tool || '-' || y.tool AS pair, count(*) AS n
FROM latest x JOIN latest y ON x.path = y.path AND x.result = y.result AND x.pos < y.pos
GROUP BY x.tool || '-' || y.tool
"""

PAIRWISE_AGREEMENT_ANY_TOOLS_SQL = _ANY_TOOLS.format(
    tools="('droid', 1), ('unixfile', 2), ('tika', 3), ('ffident', 4)", prop="mime"
)

PUID_AGREEMENT_SQL = _ANY_TOOLS.format(tools="('droid', 1), ('fido', 2)", prop="puid")

INGEST_RECORDS_SQL = _BASE + """
SELECT DISTINCT run_id, file_name, line_no, received_at, path, tool, property, result FROM records
"""

PUID_MIME_CONSISTENCY_SQL = _BASE + """
, droid_last AS (
  SELECT path, property, result FROM records
  WHERE tool = 'droid' AND property IN ('puid', 'mime')
  QUALIFY row_number() OVER (PARTITION BY path, property
                             ORDER BY received_at DESC, run_id DESC, file_name DESC, line_no DESC) = 1
), both_ids AS (
  SELECT p.result AS puid, m.result AS mime FROM droid_last p
  JOIN droid_last m ON p.path = m.path AND p.property = 'puid' AND m.property = 'mime'
)
SELECT puid, mime, count(*) AS n, sum(count(*)) OVER (PARTITION BY puid) AS puid_files,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY puid) AS share
FROM both_ids GROUP BY puid, mime
"""

COLLECTION_DISAGREEMENT_HOTSPOTS_SQL = VERDICTS_ENRICHED_SQL.replace(
    "SELECT v.path, v.droid, v.unixfile, v.tika, r.container_id, k.collection",
    ", enriched AS (SELECT v.path, v.droid, v.unixfile, v.tika, r.container_id, k.collection",
).rstrip() + """)
SELECT collection, count(*) AS judged_files,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM markers m WHERE m.path = e.path)) AS disagreeing_files,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM markers m WHERE m.path = e.path)) AS DOUBLE) / count(*) AS share
FROM enriched e
WHERE (CAST(droid IS NOT NULL AS INT) + CAST(unixfile IS NOT NULL AS INT) + CAST(tika IS NOT NULL AS INT)) >= 2
GROUP BY collection
"""

AGREEMENT_DRIFT_BY_TOOL_VERSION_SQL = _BASE + """
, run_latest AS (
  SELECT run_id, path, tool, result FROM compared
  QUALIFY row_number() OVER (PARTITION BY run_id, path, tool ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
), run_paths AS (
  SELECT DISTINCT l.path, l.run_id, r.started_at, r.tool_versions
  FROM run_latest l JOIN ident_runs r ON l.run_id = r.run_id
), steps AS (
  SELECT path, run_id,
         lag(run_id) OVER (PARTITION BY path ORDER BY started_at, run_id) AS previous_run,
         lag(tool_versions) OVER (PARTITION BY path ORDER BY started_at, run_id) AS versions_before,
         tool_versions AS versions_after
  FROM run_paths
), transitions AS (
  SELECT s.versions_before, s.versions_after, p.pair,
         (SELECT a.result FROM run_latest a WHERE a.run_id = s.previous_run AND a.path = s.path AND a.tool = p.a)
       = (SELECT b.result FROM run_latest b WHERE b.run_id = s.previous_run AND b.path = s.path AND b.tool = p.b) AS before,
         (SELECT a.result FROM run_latest a WHERE a.run_id = s.run_id AND a.path = s.path AND a.tool = p.a)
       = (SELECT b.result FROM run_latest b WHERE b.run_id = s.run_id AND b.path = s.path AND b.tool = p.b) AS after
  FROM steps s CROSS JOIN pairs p
  WHERE s.previous_run IS NOT NULL AND s.versions_before IS DISTINCT FROM s.versions_after
)
SELECT versions_before, versions_after, pair,
       count(*) FILTER (WHERE before AND after) AS kept_agreeing,
       count(*) FILTER (WHERE NOT before AND after) AS gained,
       count(*) FILTER (WHERE before AND NOT after) AS lost,
       count(*) FILTER (WHERE NOT before AND NOT after) AS kept_disagreeing
FROM transitions WHERE before IS NOT NULL AND after IS NOT NULL
GROUP BY versions_before, versions_after, pair
"""

VERDICT_STABILITY_BY_COLLECTION_SQL = _BASE + """
, run_latest AS (
  SELECT c.run_id, c.path, c.tool, c.result, r.started_at, k.collection
  FROM compared c JOIN ident_runs r ON c.run_id = r.run_id
  LEFT JOIN containers k ON r.container_id = k.container_id
  QUALIFY row_number() OVER (PARTITION BY c.run_id, c.path, c.tool
                             ORDER BY c.received_at DESC, c.file_name DESC, c.line_no DESC) = 1
), stepped AS (
  SELECT collection, path, tool,
         lag(result) OVER (PARTITION BY collection, path, tool ORDER BY started_at, run_id) AS before, result
  FROM run_latest
), per_statement AS (
  SELECT collection, path, tool, count(*) AS runs,
         bool_or(coalesce(before <> result, false)) AS changed
  FROM stepped GROUP BY collection, path, tool
)
SELECT collection, count(*) AS reidentified, count(*) FILTER (WHERE changed) AS changed,
       CAST(count(*) FILTER (WHERE changed) AS DOUBLE) / count(*) AS share
FROM per_statement WHERE runs >= 2 GROUP BY collection
"""

# Record lines per tool and hour whose hour ended at or before the final watermark (latest
# record arrival minus the 6-hour allowance): the stream's output when the whole table
# arrives in one micro-batch, so no line is late.
STREAMING_HOURLY_LINE_COUNTS_SQL = _BASE + """
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
       time_bucket(INTERVAL 1 HOUR, received_at) + INTERVAL 1 HOUR AS hour_end, tool, count(*) AS lines
FROM records
WHERE time_bucket(INTERVAL 1 HOUR, received_at) + INTERVAL 1 HOUR
      <= (SELECT max(received_at) FROM records) - INTERVAL 6 HOUR
GROUP BY ALL
"""

FORMAT_PROFILE_SQL = VERDICTS_ENRICHED_SQL.replace(
    "SELECT v.path, v.droid, v.unixfile, v.tika, r.container_id, k.collection",
    ", enriched AS (SELECT v.path, k.collection",
).rstrip() + """), sizes AS (
  SELECT path, CAST(result AS DECIMAL(38, 0)) AS size FROM records
  WHERE tool = 'unixfile' AND property = 'size' AND regexp_full_match(result, '[0-9]{1,18}')
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, run_id DESC, file_name DESC, line_no DESC) = 1
), types AS (SELECT DISTINCT path, result AS mime FROM markers)
SELECT e.collection, t.mime, count(*) AS files, count(s.size) AS sized_files, coalesce(sum(s.size), 0) AS bytes
FROM enriched e LEFT JOIN types t ON e.path = t.path LEFT JOIN sizes s ON e.path = s.path
GROUP BY ALL
"""

CHECKSUM_AUDIT_SQL = _BASE + """
, sums AS (
  SELECT *, translate(result, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS checksum
  FROM records WHERE property = 'md5'
), current AS (
  SELECT path, checksum, run_id FROM sums
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, run_id DESC, file_name DESC, line_no DESC) = 1
), several AS (SELECT path FROM sums GROUP BY path HAVING count(DISTINCT checksum) > 1)
SELECT k.collection, count(*) AS files, count(DISTINCT c.checksum) AS contents,
       count(*) - count(DISTINCT c.checksum) AS extra_copies,
       count(*) FILTER (WHERE c.path IN (SELECT path FROM several)) AS changed
FROM current c LEFT JOIN ident_runs r ON c.run_id = r.run_id LEFT JOIN containers k ON r.container_id = k.container_id
GROUP BY k.collection
"""

# The verdict table without the output of runs of the kind "rerun".
VERDICTS_WITHOUT_RERUNS_SQL = PIVOT_VERDICTS_SQL.replace(
    "FROM ident_lines)",
    "FROM ident_lines WHERE run_id NOT IN (SELECT run_id FROM ident_runs WHERE run_kind = 'rerun' AND run_id IS NOT NULL))",
)

TOOL_VERSION_MIME_SHIFT_SQL = _BASE + """
, entries AS (
  SELECT run_id, started_at, unnest(tool_versions) AS entry, generate_subscripts(tool_versions, 1) AS place FROM ident_runs
), versions AS (
  SELECT e.run_id, e.started_at, t.tool, substr(e.entry, instr(e.entry, ' ') + 1) AS version
  FROM entries e JOIN (VALUES ('droid', 'droid'), ('file', 'unixfile'), ('tika', 'tika')) t(name, tool)
  ON instr(e.entry, ' ') > 0 AND split_part(e.entry, ' ', 1) = t.name
  QUALIFY row_number() OVER (PARTITION BY e.run_id, t.tool ORDER BY e.place) = 1
), run_latest AS (
  SELECT run_id, path, tool, result FROM compared
  QUALIFY row_number() OVER (PARTITION BY run_id, path, tool ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
), placed AS (
  SELECT l.path, l.tool, l.result, v.version,
         row_number() OVER (PARTITION BY l.path, l.tool ORDER BY v.started_at, v.run_id) AS step
  FROM run_latest l JOIN versions v ON l.run_id = v.run_id AND l.tool = v.tool
)
SELECT a.tool, a.version AS version_before, b.version AS version_after, a.result AS mime_before, b.result AS mime_after,
       count(DISTINCT a.path) AS n
FROM placed a JOIN placed b ON a.path = b.path AND a.tool = b.tool AND b.step = a.step + 1
WHERE a.version <> b.version AND a.result <> b.result
GROUP BY ALL
"""

TOOL_DISSENT_BY_TYPE_SQL = _BASE + """
, others AS (
  SELECT m.path, m.result AS mime, t.tool
  FROM markers m JOIN (VALUES ('droid-unixfile', 'tika'), ('droid-tika', 'unixfile'), ('unixfile-tika', 'droid')) t(pair, tool)
  ON m.pair = t.pair
)
SELECT o.tool, o.mime, count(*) AS files, count(*) FILTER (WHERE l.result = o.mime) AS confirmed,
       count(*) FILTER (WHERE l.result <> o.mime) AS dissented, count(*) FILTER (WHERE l.result IS NULL) AS missing
FROM others o LEFT JOIN latest l ON o.path = l.path AND o.tool = l.tool
GROUP BY o.tool, o.mime
"""

EXTENSION_MISMATCHES_SQL = _BASE + """
, named AS (
  SELECT DISTINCT path, string_split(path, '/')[-1] AS name,
         translate(trim(split_part(result, ';', 1), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mime
  FROM markers
), typed AS (
  SELECT path, mime, translate(string_split(name, '.')[-1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS extension
  FROM named WHERE contains(name, '.') AND NOT ends_with(name, '.')
), usual AS (
  SELECT extension, mime FROM typed GROUP BY extension, mime
  QUALIFY row_number() OVER (PARTITION BY extension ORDER BY count(*) DESC, mime) = 1
)
SELECT t.path, t.extension, t.mime, u.mime AS usual_mime
FROM typed t JOIN usual u ON t.extension = u.extension WHERE t.mime <> u.mime
"""

METADATA_CONSOLIDATION_SQL = _BASE + """
, stated AS (
  SELECT path, tool, property, result FROM records
  QUALIFY row_number() OVER (PARTITION BY path, tool, property ORDER BY received_at DESC, run_id DESC, file_name DESC, line_no DESC) = 1
), votes AS (SELECT path, property, result, count(*) AS n FROM stated GROUP BY ALL
), most AS (SELECT path, property, max(n) AS support, sum(n) AS tools, count(*) AS results FROM votes GROUP BY ALL)
SELECT m.path, m.property, CASE WHEN count(*) = 1 THEN min(v.result) END AS value,
       CAST(m.tools AS BIGINT) AS tools, m.results, m.support
FROM most m JOIN votes v ON m.path = v.path AND m.property = v.property AND v.n = m.support
GROUP BY m.path, m.property, m.tools, m.results, m.support
"""

FAULTY_RUN_CHECK_SQL = _BASE + _PER_RUN + """
, cases AS (
  SELECT x.run_id, t.tool, x.result AS type, CASE WHEN z.result = x.result THEN 0 ELSE 1 END AS failed
  FROM run_latest x JOIN run_latest y ON x.run_id = y.run_id AND x.path = y.path AND x.result = y.result AND x.tool < y.tool
  JOIN (VALUES ('droid'), ('unixfile'), ('tika')) t(tool) ON t.tool <> x.tool AND t.tool <> y.tool
  LEFT JOIN run_latest z ON z.run_id = x.run_id AND z.path = x.path AND z.tool = t.tool
), usual AS (SELECT tool, type, avg(failed) AS rate FROM cases GROUP BY ALL)
SELECT c.run_id, c.tool, count(*) AS files, CAST(sum(failed) AS BIGINT) AS failed, sum(rate) AS expected,
       round((sum(failed) - sum(rate)) / nullif(sqrt(sum(rate * (1 - rate))), 0), 6) AS deviation
FROM cases c JOIN usual u ON c.tool = u.tool AND c.type = u.type GROUP BY c.run_id, c.tool
"""

SIMILAR_ARCHIVES_SQL = _BASE + """
, current AS (
  SELECT r.container_id, path, translate(result, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS checksum
  FROM records JOIN ident_runs r USING (run_id) WHERE property = 'md5'
  QUALIFY row_number() OVER (PARTITION BY r.container_id, path ORDER BY received_at DESC, run_id DESC, file_name DESC, line_no DESC) = 1
), contents AS (SELECT DISTINCT container_id, checksum FROM current
), sizes AS (SELECT container_id, count(*) AS n FROM contents GROUP BY ALL
), joint AS (
  SELECT x.container_id AS a, y.container_id AS b, count(*) AS shared
  FROM contents x JOIN contents y ON x.checksum = y.checksum AND x.container_id < y.container_id GROUP BY ALL
)
SELECT a, b, x.n, y.n, shared, shared / (x.n + y.n - shared) AS similarity
FROM joint JOIN sizes x ON x.container_id = a JOIN sizes y ON y.container_id = b
WHERE 2 * shared > x.n + y.n - shared
"""

# Every set of traits is a group of a cube over the six kinds of traits.
DISAGREEMENT_RULES_SQL = VERDICTS_ENRICHED_SQL.replace(
    "SELECT v.path, v.droid, v.unixfile, v.tika, r.container_id, k.collection",
    ", enriched AS (SELECT v.path, v.droid, v.unixfile, v.tika, k.collection, k.container_format",
).rstrip() + """), named AS (SELECT *, string_split(path, '/')[-1] AS name FROM enriched
), traits AS (
  SELECT 'droid=' || droid AS a, 'unixfile=' || unixfile AS b, 'tika=' || tika AS c, 'collection=' || collection AS d,
         'format=' || container_format AS e,
         CASE WHEN contains(name, '.') AND NOT ends_with(name, '.') THEN 'extension='
              || translate(string_split(name, '.')[-1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS f,
         CAST(path NOT IN (SELECT path FROM markers) AS INT) AS disputed
  FROM named WHERE CAST(droid IS NOT NULL AS INT) + CAST(unixfile IS NOT NULL AS INT) + CAST(tika IS NOT NULL AS INT) >= 2
), sets AS (
  SELECT list_sort(list_filter([a, b, c, d, e, f], lambda x: x IS NOT NULL)) AS traits, count(*) AS files, sum(disputed) AS disputed,
         sum(disputed) / count(*) AS share
  FROM traits GROUP BY CUBE (a, b, c, d, e, f)
  HAVING (grouping(a) = 1 OR a IS NOT NULL) AND (grouping(b) = 1 OR b IS NOT NULL) AND (grouping(c) = 1 OR c IS NOT NULL)
     AND (grouping(d) = 1 OR d IS NOT NULL) AND (grouping(e) = 1 OR e IS NOT NULL) AND (grouping(f) = 1 OR f IS NOT NULL)
), large AS (SELECT * FROM sets WHERE disputed >= 0.01 * (SELECT disputed FROM sets WHERE traits = []) AND disputed > 0)
SELECT traits, files, CAST(disputed AS BIGINT) AS disputed, share, share / (SELECT share FROM sets WHERE traits = []) AS lift
FROM large l WHERE traits <> []
  AND NOT EXISTS (SELECT 1 FROM large s WHERE len(s.traits) < len(l.traits) AND list_has_all(l.traits, s.traits) AND s.share >= l.share)
"""

DELIVERY_SESSIONS_SQL = _BASE + """
, arrivals AS (
  SELECT tool, received_at, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY tool ORDER BY received_at) AS silence
  FROM records WHERE received_at IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (silence IS NULL OR silence > 21600000000)
            OVER (PARTITION BY tool ORDER BY received_at RANGE UNBOUNDED PRECEDING) AS session
  FROM arrivals
)
SELECT tool, min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS records,
       max(silence) FILTER (silence > 21600000000) // 1000000 AS silent_seconds
FROM numbered GROUP BY tool, session"""

# Exact counts; the query estimates them beyond 65,536 files a month.
DISTINCT_FILES_BY_MONTH_SQL = _BASE + """
, months AS (
  SELECT DISTINCT CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS period, path FROM records
), ordered AS (
  SELECT period, lag(period) OVER (ORDER BY period) AS before FROM (SELECT DISTINCT period FROM months WHERE period IS NOT NULL)
)
SELECT m.period, count(*) AS files, count(b.path) AS returning
FROM months m LEFT JOIN ordered o ON m.period = o.period LEFT JOIN months b ON b.period = o.before AND b.path = m.path
GROUP BY m.period"""
