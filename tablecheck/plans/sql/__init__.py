"""Reference SQL for the jobs, as DuckDB queries over the tables as views.

Each query's SQL states what the job returns, written independently of the
Spark plan, so tests can compare the two. Most live in ``<job>.sql`` files
here; the rule-driven check tables share one template, filled in per rule
set, table and final selection below.
"""

from __future__ import annotations

from importlib import resources


def jvm_type_sql(column: str = "data_type") -> str:
    """DuckDB type names (in ``column``) mapped to the JVM type names rules use."""
    return f"""CASE
      WHEN {column} = 'VARCHAR' THEN 'string'
      WHEN {column} = 'BIGINT' THEN 'long'
      WHEN {column} = 'INTEGER' THEN 'integer'
      WHEN {column} = 'SMALLINT' THEN 'short'
      WHEN {column} = 'TINYINT' THEN 'byte'
      WHEN {column} = 'DOUBLE' THEN 'double'
      WHEN {column} = 'FLOAT' THEN 'float'
      WHEN {column} = 'BOOLEAN' THEN 'boolean'
      WHEN {column} = 'BLOB' THEN 'binary'
      WHEN {column} = 'DATE' THEN 'date'
      WHEN {column} = 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      WHEN {column} = 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN {column} LIKE 'DECIMAL(%' THEN lower(replace({column}, ' ', ''))
      ELSE lower({column}) END"""


# Every enabled check of a rule set on its table, passes included.
CHECK_TABLE_TEMPLATE = """
WITH rules AS (
  SELECT * FROM column_rule WHERE rule_set = '{rule_set}'
),
schema AS (
  SELECT column_name AS col, {jvm_type} AS actual_type
  FROM information_schema.columns WHERE table_name = '{table}'
),
cells AS (
  SELECT column_name AS col, v
  FROM (SELECT COLUMNS(* EXCLUDE ({binary_columns}))::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
blob_cells AS (
  SELECT CASE
      WHEN file_blob IS NULL OR octet_length(file_blob) < 4 THEN 'unknown'
      WHEN starts_with(hex(file_blob), '25504446') THEN 'pdf'
      WHEN starts_with(hex(file_blob), 'FFD8FF') THEN 'jpeg'
      WHEN starts_with(hex(file_blob), '89504E47') THEN 'png'
      WHEN starts_with(hex(file_blob), '504B0304') THEN 'zip'
      ELSE 'unknown' END AS fmt
  FROM {blob_table}
),
per_rule AS (
  SELECT r.rule_id, r.rule_order, r.column_name, r.data_length, r.min_length, r.max_length,
    count(*) AS n,
    count(*) FILTER (WHERE c.v IS NULL OR trim(c.v, ' ') = '') AS missing,
    count(*) - (count(DISTINCT c.v) + max(CASE WHEN c.v IS NULL THEN 1 ELSE 0 END)) AS surplus,
    count(*) FILTER (WHERE c.v IS NULL OR length(trim(c.v, ' ')) <> r.data_length) AS length_bad,
    count(*) FILTER (WHERE c.v IS NULL OR NOT (
        (regexp_full_match(trim(c.v, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         OR regexp_full_match(trim(c.v, ' '),
              '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
        AND substr(trim(c.v, ' '), 1, 4) <> '0000'
        AND try_cast(substr(trim(c.v, ' '), 1, 10) AS DATE) IS NOT NULL)) AS date_bad,
    count(*) FILTER (WHERE c.v IS NULL) AS nulls,
    count(*) FILTER (WHERE c.v IS NULL OR length(trim(c.v, ' ')) < r.min_length
                     OR length(trim(c.v, ' ')) > r.max_length) AS range_bad
  FROM rules r JOIN cells c ON lower(c.col) = lower(r.column_name)
  GROUP BY ALL
),
typed AS (
  SELECT r.*, s.actual_type FROM rules r JOIN schema s ON lower(s.col) = lower(r.column_name)
),
results AS (
  SELECT rule_id, rule_order, column_name, 1 AS check_index, 'type' AS check_name,
         actual_type = data_type AS passed, NULL::BIGINT AS matched_rows,
         'Type mismatch: expected ''' || data_type || ''', found ''' || actual_type || '''' AS fail_reason
  FROM typed WHERE type_check
  UNION ALL
  SELECT rule_id, rule_order, column_name, 2, 'null', {null_passed}, missing, {null_reason}
  FROM per_rule JOIN rules USING (rule_id, rule_order, column_name) WHERE null_check
  UNION ALL
  SELECT rule_id, rule_order, column_name, 3, 'unique', surplus = 0, surplus, 'Column contains duplicate values'
  FROM per_rule JOIN rules USING (rule_id, rule_order, column_name) WHERE unique_check
  UNION ALL
  SELECT rule_id, rule_order, column_name, 4, 'length', length_bad = 0, length_bad,
         'Length mismatch: expected ''' || per_rule.data_length || ''' characters'
  FROM per_rule JOIN rules USING (rule_id, rule_order, column_name) WHERE length_check
  UNION ALL
  SELECT rule_id, rule_order, column_name, 5, 'date', date_bad = 0, date_bad, 'Invalid date or datetime format'
  FROM per_rule JOIN rules USING (rule_id, rule_order, column_name) WHERE date_check
  UNION ALL
  SELECT t.rule_id, t.rule_order, t.column_name, 6, 'boolean',
         CASE WHEN t.actual_type = 'boolean' THEN p.nulls = 0 ELSE false END,
         CASE WHEN t.actual_type = 'boolean' THEN p.nulls END,
         CASE WHEN t.actual_type = 'boolean' THEN 'Invalid boolean value (should be true or false)'
              ELSE 'Expected boolean type, found ''' || t.actual_type || '''' END
  FROM typed t LEFT JOIN per_rule p USING (rule_id) WHERE t.boolean_check
  UNION ALL
  SELECT rule_id, rule_order, column_name, 7, 'range', range_bad = 0, range_bad,
         'Length out of range: expected between ' || per_rule.min_length || ' and ' || per_rule.max_length
  FROM per_rule JOIN rules USING (rule_id, rule_order, column_name) WHERE range_check
  UNION ALL
  SELECT rule_id, rule_order, column_name, 8, 'file_format', bad = 0, bad, 'Invalid format: not a PDF'
  FROM rules, (SELECT count(*) FILTER (WHERE fmt <> 'pdf') AS bad FROM blob_cells) WHERE file_format_check
)
"""

_CHECKS_SELECT = """SELECT rule_id, rule_order, column_name, check_index, check_name, passed, matched_rows,
       CASE WHEN NOT passed THEN fail_reason END AS reason
FROM results"""

_FINDINGS_SELECT = """SELECT rule_id, rule_order, column_name, check_index, check_name, matched_rows,
       fail_reason AS reason
FROM results WHERE NOT passed"""

_SINGLE_CHECK_SELECT = """SELECT rule_id, column_name, passed, matched_rows,
       CASE WHEN NOT passed THEN fail_reason END AS reason
FROM results WHERE check_index = {check_index}"""

_TYPE_CHECK_SELECT = """SELECT rule_id, column_name, actual_type, actual_type = data_type AS passed,
       NULL::BIGINT AS matched_rows,
       CASE WHEN actual_type <> data_type
            THEN 'Type mismatch: expected ''' || data_type || ''', found ''' || actual_type || '''' END AS reason
FROM typed WHERE type_check"""

_REPORT_SELECT = """SELECT count(*) = 0 AS passed, count(*) AS finding_count,
       CASE WHEN count(*) = 0 THEN 'All columns passed validation.'
            ELSE 'Validation failed for the following columns:' || chr(10)
                 || string_agg(' - ' || column_name || ': ' || fail_reason, chr(10)
                               ORDER BY rule_order, check_index, rule_id) END AS report
FROM results WHERE NOT passed"""

_PROBES_SELECT = """SELECT rule_id, check_index, check_name, matched_rows > 0 AS has_violation
FROM results WHERE check_index IN (2, 4, 5, 7) OR (check_index = 6 AND matched_rows IS NOT NULL)"""

# Null-check polarity: the pass test and the finding text.
_REQUIRE = ("missing > 0", "'Doesn''t Contains null or empty values'")
_FORBID = ("missing = 0", "'Contains null or empty values'")


def check_table_sql(rule_set: str, table: str, select: str, missing: tuple[str, str] = _REQUIRE) -> str:
    """The check table of a rule set on its table, followed by ``select``."""
    has_blob = table == "attachment"
    body = CHECK_TABLE_TEMPLATE.format(
        rule_set=rule_set, table=table, jvm_type=jvm_type_sql(),
        binary_columns="file_blob" if has_blob else "__none__",
        blob_table="attachment" if has_blob else "(SELECT NULL::BLOB AS file_blob WHERE false)",
        null_passed=missing[0], null_reason=missing[1],
    )
    if not has_blob:
        body = body.replace("COLUMNS(* EXCLUDE (__none__))", "COLUMNS(*)")
    return body + select


def _claim_check(check_index: int, missing: tuple[str, str] = _REQUIRE) -> str:
    return check_table_sql("claim_intake", "claim", _SINGLE_CHECK_SELECT.format(check_index=check_index), missing)


# Rule sets validated together, each on its own table.
VALIDATED_SETS = (("slot_demo", "city_slot"), ("claim_intake", "claim"), ("address_intake", "address"),
                  ("attachment_intake", "attachment"))


def _tagged_union(select: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{rule_set}' AS rule_set, '{table}' AS target_table, * FROM ("
        f"{check_table_sql(rule_set, table, select)})"
        for rule_set, table in VALIDATED_SETS)


CHECK_RESULTS_CLAIM_INTAKE = check_table_sql("claim_intake", "claim", _CHECKS_SELECT)
VALIDATE_CLAIM_INTAKE = check_table_sql("claim_intake", "claim", _FINDINGS_SELECT)
VALIDATE_SLOT_DEMO = check_table_sql("slot_demo", "city_slot", _FINDINGS_SELECT)
VALIDATE_ADDRESS_INTAKE = check_table_sql("address_intake", "address", _FINDINGS_SELECT)
VALIDATE_ATTACHMENT_INTAKE = check_table_sql("attachment_intake", "attachment", _FINDINGS_SELECT)
REPORT_CLAIM_INTAKE = check_table_sql("claim_intake", "claim", _REPORT_SELECT)
REPORT_SLOT_DEMO = check_table_sql("slot_demo", "city_slot", _REPORT_SELECT)
CHECK_TYPE_CLAIM = check_table_sql("claim_intake", "claim", _TYPE_CHECK_SELECT)
HAS_VIOLATION_ALL_CHECKS = check_table_sql("claim_intake", "claim", _PROBES_SELECT)
VALIDATE_ALL_RULE_SETS = _tagged_union(_FINDINGS_SELECT)
REPORT_ALL_RULE_SETS = _tagged_union(_REPORT_SELECT)

# Stored columns of the raw tables, with 0-based positions and JVM type names.
SCHEMA_INVENTORY = f"""SELECT table_name, column_name, (ordinal_position - 1)::INTEGER AS position,
       {jvm_type_sql()} AS type_name
FROM information_schema.columns
WHERE table_name IN ('claim', 'address', 'city_slot', 'attachment')"""

# Each rule's column resolved on its target table, ignoring case.
_RESOLVED = f"""SELECT r.*, c.column_name AS resolved_name, {jvm_type_sql("c.data_type")} AS actual_type
  FROM column_rule r LEFT JOIN information_schema.columns c
    ON c.table_name = r.target_table AND lower(c.column_name) = lower(r.column_name)"""

RULE_COLUMN_RESOLUTION = f"""SELECT rule_id, target_table, column_name, resolved_name,
       CASE WHEN resolved_name IS NOT NULL THEN resolved_name = column_name END AS exact_case,
       CASE WHEN resolved_name IS NOT NULL THEN actual_type END AS actual_type
FROM ({_RESOLVED})"""

TYPE_DRIFT_ALL_RULE_SETS = f"""SELECT rule_id, rule_set, column_name, data_type,
       CASE WHEN resolved_name IS NOT NULL THEN actual_type END AS actual_type,
       CASE WHEN resolved_name IS NOT NULL THEN actual_type = data_type END AS matches, type_check
FROM ({_RESOLVED})"""

# Name flags for five address columns whose expected types are written in mixed case.
FLAG_DATATYPE_ADDRESS = f"""WITH stored AS (
  SELECT column_name, {jvm_type_sql()} AS jvm FROM information_schema.columns WHERE table_name = 'address'
),
expected AS (
  SELECT * FROM (VALUES ('address_id', 'BIGINT'), ('address', 'STRING'), ('member_id', 'String'),
                        ('is_primary', 'BOOLEAN'), ('updated_at', 'TIMESTAMP')) v(col, type_name)
),
verdict AS (
  SELECT e.col, s.jvm = lower(e.type_name) AS ok FROM expected e JOIN stored s ON s.column_name = e.col
)
SELECT a.address_id,
  CASE WHEN (SELECT ok FROM verdict WHERE col = 'address_id') THEN 'address_id' END AS address_id_DATATYPE,
  CASE WHEN (SELECT ok FROM verdict WHERE col = 'address') THEN 'address' END AS address_DATATYPE,
  CASE WHEN (SELECT ok FROM verdict WHERE col = 'member_id') THEN 'member_id' END AS member_id_DATATYPE,
  CASE WHEN (SELECT ok FROM verdict WHERE col = 'is_primary') THEN 'is_primary' END AS is_primary_DATATYPE,
  CASE WHEN (SELECT ok FROM verdict WHERE col = 'updated_at') THEN 'updated_at' END AS updated_at_DATATYPE
FROM address a"""

_TEMPLATED = {
    "check_results_claim_intake": CHECK_RESULTS_CLAIM_INTAKE,
    "validate_claim_intake": VALIDATE_CLAIM_INTAKE,
    "validate_slot_demo": VALIDATE_SLOT_DEMO,
    "validate_address_intake": VALIDATE_ADDRESS_INTAKE,
    "validate_attachment_intake": VALIDATE_ATTACHMENT_INTAKE,
    "report_claim_intake": REPORT_CLAIM_INTAKE,
    "report_slot_demo": REPORT_SLOT_DEMO,
    "validate_all_rule_sets": VALIDATE_ALL_RULE_SETS,
    "report_all_rule_sets": REPORT_ALL_RULE_SETS,
    "check_type_claim": CHECK_TYPE_CLAIM,
    "check_missing_require_claim": _claim_check(2),
    "check_missing_forbid_claim": _claim_check(2, _FORBID),
    "check_unique_claim": _claim_check(3),
    "check_exact_length_claim": _claim_check(4),
    "check_date_format_claim": _claim_check(5),
    "check_boolean_claim": _claim_check(6),
    "check_length_range_claim": _claim_check(7),
    "has_violation_all_checks": HAS_VIOLATION_ALL_CHECKS,
    "schema_inventory": SCHEMA_INVENTORY,
    "rule_column_resolution": RULE_COLUMN_RESOLUTION,
    "type_drift_all_rule_sets": TYPE_DRIFT_ALL_RULE_SETS,
    "flag_datatype_address": FLAG_DATATYPE_ADDRESS,
}


# Rows of the claim table breaking each row-level check of claim_intake:
# missing value (optional), exact length, date, length range, and the Boolean
# check of a Boolean-typed column. ``grp`` is the grouping value of the row.
ROW_HITS_TEMPLATE = """
WITH rules AS (
  SELECT * FROM column_rule WHERE rule_set = 'claim_intake'
),
src AS (
  SELECT row_number() OVER () AS rid, {group_expr} AS grp, * FROM claim
),
cells AS (
  SELECT rid, column_name AS col, v
  FROM (SELECT rid, COLUMNS(* EXCLUDE (rid, grp))::VARCHAR FROM src)
       UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (rid))))
),
boolean_columns AS (
  SELECT lower(column_name) AS col FROM information_schema.columns
  WHERE table_name = 'claim' AND data_type = 'BOOLEAN'
),
checks AS (
  SELECT rule_id, column_name, 2 AS check_index, 'null' AS check_name FROM rules WHERE null_check AND {with_null}
  UNION ALL SELECT rule_id, column_name, 4, 'length' FROM rules WHERE length_check
  UNION ALL SELECT rule_id, column_name, 5, 'date' FROM rules WHERE date_check
  UNION ALL SELECT rule_id, column_name, 6, 'boolean' FROM rules
            WHERE boolean_check AND lower(column_name) IN (SELECT col FROM boolean_columns)
  UNION ALL SELECT rule_id, column_name, 7, 'range' FROM rules WHERE range_check
),
hits AS (
  SELECT c.rid, k.rule_id, k.check_index, k.check_name, c.v AS value
  FROM checks k JOIN rules r USING (rule_id) JOIN cells c ON lower(c.col) = lower(k.column_name)
  WHERE CASE k.check_index
    WHEN 2 THEN c.v IS NULL OR trim(c.v, ' ') = ''
    WHEN 4 THEN c.v IS NULL OR length(trim(c.v, ' ')) <> r.data_length
    WHEN 5 THEN c.v IS NULL OR NOT coalesce(
        (regexp_full_match(trim(c.v, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         OR regexp_full_match(trim(c.v, ' '),
              '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
        AND substr(trim(c.v, ' '), 1, 4) <> '0000'
        AND try_cast(substr(trim(c.v, ' '), 1, 10) AS DATE) IS NOT NULL, false)
    WHEN 6 THEN c.v IS NULL
    ELSE c.v IS NULL OR length(trim(c.v, ' ')) < r.min_length OR length(trim(c.v, ' ')) > r.max_length
  END
)
"""

_GROUPED_SELECT = """SELECT g.grp AS {group_name}, k.rule_id, k.check_index, k.check_name, g.rows,
       coalesce(m.matched, 0) AS matched_rows
FROM (SELECT grp, count(*) AS rows FROM src GROUP BY grp) g
CROSS JOIN checks k
LEFT JOIN (SELECT s.grp, h.rule_id, h.check_index, count(*) AS matched
           FROM hits h JOIN src s USING (rid) GROUP BY ALL) m
  ON m.grp IS NOT DISTINCT FROM g.grp AND m.rule_id = k.rule_id AND m.check_index = k.check_index"""

_FIRST_VIOLATIONS_SELECT = """SELECT rule_id, check_index, rank::INTEGER AS rank, claim_id, value FROM (
  SELECT *, row_number() OVER (PARTITION BY rule_id, check_index ORDER BY claim_id) AS rank
  FROM (SELECT DISTINCT h.rule_id, h.check_index, s.claim_id, h.value FROM hits h JOIN src s USING (rid)))
WHERE rank <= 5"""


def _row_hits_sql(select: str, group_expr: str = "NULL", with_null: bool = True) -> str:
    return ROW_HITS_TEMPLATE.format(group_expr=group_expr, with_null="true" if with_null else "false") + select


VALIDATE_BY_LOAD_DATE = _row_hits_sql(_GROUPED_SELECT.format(group_name="load_date"), "load_date")
VIOLATIONS_BY_PROVIDER = _row_hits_sql(_GROUPED_SELECT.format(group_name="provider_code"), "provider_code")
DAILY_VIOLATIONS = _row_hits_sql(_GROUPED_SELECT.format(group_name="received_day"),
                                 "CAST(received_ts AT TIME ZONE 'UTC' AS DATE)")
FIRST_VIOLATIONS_PER_CHECK = _row_hits_sql(_FIRST_VIOLATIONS_SELECT, with_null=False)

_TEMPLATED.update({
    "validate_by_load_date": VALIDATE_BY_LOAD_DATE,
    "violations_by_provider": VIOLATIONS_BY_PROVIDER,
    "first_violations_per_check": FIRST_VIOLATIONS_PER_CHECK,
    # A stream's final result equals its batch counterpart's.
    "daily_violation_stream": DAILY_VIOLATIONS,
    "validation_stream_claims": CHECK_RESULTS_CLAIM_INTAKE,
})


# Queries whose result equals another query's: streams and their batch
# counterparts, and each single operator run as the claim-system job.
SAME_RESULT_AS = {
    "quarantine_stream_claims": "quarantine_claims",
    "attachment_format_stream": "format_counts_attachment",
    "scan_parquet": "scan_claim",
    "check_type": "check_type_claim",
    "check_null_or_empty": "check_missing_require_claim",
    "check_unique": "check_unique_claim",
    "check_exact_length": "check_exact_length_claim",
    "check_date_format": "check_date_format_claim",
    "check_boolean": "check_boolean_claim",
    "check_length_range": "check_length_range_claim",
    "has_violation": "has_violation_claim",
    "validate_table": "validate_claim_intake",
    "validation_report": "report_claim_intake",
    "detect_file_format": "detect_file_format_attachment",
    "check_file_format": "check_attachment_pdf",
    "flag_datatype": "flag_datatype_address",
    "flag_not_null": "flag_not_null_claim",
    "flag_boolean": "flag_boolean_claim",
    "flag_unique": "flag_unique_slot",
    "flag_length": "flag_length_claim",
    "flag_numeric_range": "flag_numeric_range_claim",
    "annotate_constraints": "annotate_address_pre",
}


def _with_same_result_aliases(out: dict[str, str]) -> dict[str, str]:
    for name, source in SAME_RESULT_AS.items():
        out[name] = out[source]
    return out


# address rows with the address_pre flags, in constraint position order.
_ADDRESS_FLAGS = """WITH u AS (
  SELECT (SELECT count(*) FROM address) = (SELECT count(*) FROM (SELECT DISTINCT address FROM address)) AS ok
),
flags AS (
  SELECT a.*,
    CASE WHEN address IS NOT NULL THEN 'address' END AS address_NOTNULL,
    CASE WHEN lower(trim(address)) IN ('t', 'true', 'y', 'yes', '1', 'f', 'false', 'n', 'no', '0')
         THEN 'address' END AS address_BOOLEAN,
    CASE WHEN u.ok THEN 'address' END AS address_UNIQUE,
    coalesce(length(trim(address, ' ')) = 7, false) AS address_LENGTH,
    'address' AS address_DATATYPE,
    CASE WHEN member_id IS NOT NULL THEN 'member_id' END AS member_id_NOTNULL,
    'member_id' AS member_id_DATATYPE,
    CASE WHEN lower(trim(active)) IN ('t', 'true', 'y', 'yes', '1', 'f', 'false', 'n', 'no', '0')
         THEN 'active' END AS active_BOOLEAN,
    coalesce(length(trim(zip_code, ' ')) >= 5, false) AS zip_code_LENGTH,
    coalesce(length(trim(state_code, ' ')) <> 2, false) AS state_code_LENGTH,
    CASE WHEN is_primary IS NOT NULL THEN 'is_primary' END AS is_primary_BOOLEAN
  FROM address a, u
)
"""

# (constraint_id, flag name, pass test) of the enabled address_pre constraints.
_ADDRESS_PASS_TESTS = (
    (501, "address_NOTNULL", "address_NOTNULL IS NOT NULL"),
    (502, "address_BOOLEAN", "address_BOOLEAN IS NOT NULL"),
    (503, "address_UNIQUE", "address_UNIQUE IS NOT NULL"),
    (504, "address_LENGTH", "address_LENGTH"),
    (506, "address_DATATYPE", "address_DATATYPE IS NOT NULL"),
    (507, "member_id_NOTNULL", "member_id_NOTNULL IS NOT NULL"),
    (508, "member_id_DATATYPE", "member_id_DATATYPE IS NOT NULL"),
    (509, "active_BOOLEAN", "active_BOOLEAN IS NOT NULL"),
    (510, "zip_code_LENGTH", "zip_code_LENGTH"),
    (511, "state_code_LENGTH", "state_code_LENGTH"),
    (512, "is_primary_BOOLEAN", "is_primary_BOOLEAN IS NOT NULL"),
)

ANNOTATE_ADDRESS_PRE = _ADDRESS_FLAGS + "SELECT * FROM flags"

CONSTRAINT_PASS_COUNTS = _ADDRESS_FLAGS + "\nUNION ALL\n".join(
    f"SELECT {cid}::BIGINT AS constraint_id, '{name}' AS flag_name, count(*) FILTER (WHERE {test}) AS passed_rows, "
    f"count(*) FILTER (WHERE NOT ({test})) AS failed_rows FROM flags"
    for cid, name, test in _ADDRESS_PASS_TESTS)

ADDRESS_PRE_FAILURES = _ADDRESS_FLAGS + "SELECT address_id, failed_flags FROM (SELECT address_id, list_filter([" + \
    ", ".join(f"CASE WHEN NOT ({test}) THEN '{name}' END" for _, name, test in _ADDRESS_PASS_TESTS) + \
    "], lambda x: x IS NOT NULL) AS failed_flags FROM flags) WHERE len(failed_flags) > 0"

_TEMPLATED.update({
    "annotate_address_pre": ANNOTATE_ADDRESS_PRE,
    "constraint_pass_counts": CONSTRAINT_PASS_COUNTS,
    "address_pre_failures": ADDRESS_PRE_FAILURES,
})


# The twelve stored columns of address, in table order.
ADDRESS_COLUMNS = ("address_id", "member_id", "address", "address_line2", "city", "state_code", "zip_code",
                   "country", "is_primary", "active", "valid_from", "updated_at")


def _minimal_unique_sets_sql(columns, max_size: int = 3) -> str:
    """Every set of up to ``max_size`` columns, its distinct count, and the
    minimal unique ones among them."""
    import itertools

    sets = [c for k in range(1, max_size + 1) for c in itertools.combinations(columns, k)]
    counted = "\nUNION ALL\n".join(
        f"SELECT [{', '.join(repr(c) for c in s)}] AS cols, {len(s)} AS size, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(s)} FROM address)) AS d"
        for s in sets)
    return f"""WITH counted AS (
{counted}
),
unique_sets AS (
  SELECT cols, size FROM counted WHERE d = (SELECT count(*) FROM address)
)
SELECT cols AS columns, size::INTEGER AS size FROM unique_sets u
WHERE NOT EXISTS (
  SELECT 1 FROM unique_sets v WHERE v.size < u.size AND list_has_all(u.cols, v.cols))"""


_TEMPLATED["minimal_unique_column_sets"] = _minimal_unique_sets_sql(ADDRESS_COLUMNS)


# Per claim column: type, rows, nulls, missing, distinct non-null values and the
# trimmed length range of the text rendering (timestamps rendered in UTC
# without an offset, fractional seconds without trailing zeros).
COLUMN_PROFILE_CLAIM = f"""WITH cells AS (
  SELECT column_name, v FROM (
    SELECT COLUMNS(* EXCLUDE (received_ts))::VARCHAR, (received_ts AT TIME ZONE 'UTC')::VARCHAR AS received_ts
    FROM claim) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
types AS (
  SELECT column_name, {jvm_type_sql()} AS type_name FROM information_schema.columns WHERE table_name = 'claim'
)
SELECT c.column_name, t.type_name, count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v IS NULL OR trim(v, ' ') = '') AS missing,
       count(DISTINCT v) AS distinct_values,
       min(length(trim(v, ' ')))::INTEGER AS min_length,
       max(length(trim(v, ' ')))::INTEGER AS max_length
FROM cells c JOIN types t USING (column_name)
GROUP BY ALL"""

_TEMPLATED["column_profile_claim"] = COLUMN_PROFILE_CLAIM
_TEMPLATED["validate_claim_intake_forbid"] = check_table_sql("claim_intake", "claim", _FINDINGS_SELECT, _FORBID)


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query with reference SQL."""
    out = dict(_TEMPLATED)
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return _with_same_result_aliases(out)
