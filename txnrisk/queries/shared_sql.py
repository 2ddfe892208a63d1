"""Shared DuckDB SQL fragments used to define the queries' expected results."""

from txnrisk.schema import (
    FEATURES,
    MESSAGE_ROW_SCHEMA,
    MONEY_COLUMNS,
    TRANSACTION_WITH_ID_SCHEMA,
    RAW_COLUMN_NAMES,
    TRANSACTION_SCHEMA,
)


def nan_to_null(expr: str) -> str:
    """Build an expression that replaces NaN with null.

    Parquet statistics exclude NaN, which can cause DuckDB to incorrectly optimize ``isnan`` away.
    """
    return f"if(({expr})::VARCHAR LIKE '%nan', NULL, {expr})"


FLAGGED = f"coalesce({nan_to_null('probability')} > 0.5, false)"
MODELLED = "type IN ('TRANSFER', 'CASH_OUT')"
LABELLED = "isFraud IN (0, 1)"
NUMBERED_COLUMNS = ", ".join(TRANSACTION_WITH_ID_SCHEMA)
DAY_NO = "CASE WHEN step >= 1 THEN (step - 1) // 24 + 1 ELSE 0 END"

_CLEAN_MONEY = ", ".join(f"{nan_to_null(name)} AS {name}" for name in MONEY_COLUMNS)
_CANONICAL_NAMES = ", ".join(
    f"{RAW_COLUMN_NAMES.get(name, name)} AS {name}" for name in TRANSACTION_SCHEMA
)
_RENAMED = f"SELECT line_no, {_CANONICAL_NAMES} FROM raw_txns"

# Transaction tables with canonical column names and NaN replaced by null.
EXTRACT = f"(SELECT * REPLACE ({_CLEAN_MONEY}) FROM ({_RENAMED}))"
SETS = f"(SELECT * REPLACE ({_CLEAN_MONEY}) FROM stored_sets)"
STAGED = f"""(
    SELECT * REPLACE ({_CLEAN_MONEY}),
           if(batch_id IN (SELECT batch_id FROM consumed_batches), 'used', 'pending') AS source
    FROM staged_rows)"""

CONFUSION = f"""
    count(*) FILTER ({FLAGGED} AND isFraud = 1) AS tp,
    count(*) FILTER ({FLAGGED} AND isFraud = 0) AS fp,
    count(*) FILTER (NOT {FLAGGED} AND isFraud = 1) AS fn,
    count(*) FILTER (NOT {FLAGGED} AND isFraud = 0) AS tn"""
QUALITY = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

CURRENT_VERSION = "(SELECT max(version) FROM model_versions)"


def is_untracked(side: str) -> str:
    """Build a predicate for both ``Orig`` or ``Dest`` balances being 0 while the amount is not."""
    both_zero = f"oldBalance{side} = 0 AND newBalance{side} = 0"
    return f"coalesce({both_zero} AND amount IS DISTINCT FROM 0, false)"


def build_scoring_subquery(input_query: str, version: str = CURRENT_VERSION) -> str:
    """Build a subquery that adds ``version`` and computes ``probability`` by tree traversal."""
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN r.{name}" for name in FEATURES if name != "type"
    )
    return f"""(
    WITH RECURSIVE inputs AS MATERIALIZED (
        SELECT *, {version} AS version, row_number() OVER () AS input_no FROM ({input_query})
    ), walk AS (
        SELECT input_no, version, tree_no, node_no
        FROM inputs JOIN tree_nodes USING (version) WHERE node_no = 1
        UNION ALL
        SELECT w.input_no, w.version, w.tree_no, 2 * w.node_no + if(coalesce(
            CASE n.feature {numeric_cases}
                 ELSE CASE r.type WHEN 'CASH_OUT' THEN 0 WHEN 'TRANSFER' THEN 1 END
            END < n.node_value, n.missing_left), 0, 1)
        FROM walk w JOIN tree_nodes n USING (version, tree_no, node_no)
        JOIN inputs r ON r.input_no = w.input_no
        WHERE n.feature <> 'leaf'
    ), sums AS (
        SELECT input_no, 1 / (1 + exp(-sum(node_value))) AS probability
        FROM walk JOIN tree_nodes USING (version, tree_no, node_no)
        WHERE feature = 'leaf' GROUP BY input_no
    )
    SELECT * FROM inputs LEFT JOIN sums USING (input_no))"""


def _is_missing(expr: str) -> str:
    return f"coalesce(json_type({expr}) = 'NULL' OR ({expr})::VARCHAR = 'NaN', true)"


def _json_value(expr: str, data_type: str) -> str:
    """Build SQL that casts a JSON value to ``data_type``, or null if missing or of another type."""
    text = f"(({expr}) ->> '$')"
    if data_type == "string":
        return f"if(json_type({expr}) = 'VARCHAR', {text}, NULL)"
    if data_type == "bigint":
        return f"if(json_type({expr}) IN ('BIGINT', 'UBIGINT'), try_cast({text} AS BIGINT), NULL)"
    number = f"try_cast({text} AS DOUBLE)"
    is_number = f"json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number} AND isfinite({number}), {number}, NULL)"


def _is_type_mismatch(expr: str, data_type: str) -> str:
    return f"({_json_value(expr, data_type)} IS NULL AND NOT {_is_missing(expr)})"


def _try_parse_json(text: str) -> str:
    """Build SQL that parses text as JSON, or returns null if it is invalid.

    Infinities and trailing commas are rejected explicitly because DuckDB accepts them.
    """
    masked_text = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"if(regexp_matches({masked_text}, 'Inf|,\s*[]}}]'), NULL, try_cast({text} AS JSON))"


def _items(text: str) -> str:
    """Build SQL that extracts the elements of a JSON array, or returns null for any other text."""
    parsed = _try_parse_json(text)
    return f"if(json_type({parsed}) = 'ARRAY', json_extract({parsed}, '$[*]'), NULL)"


_ROW_FIELDS = {
    name: (f"json_extract(r, {index})", data_type)
    for index, (name, data_type) in enumerate(MESSAGE_ROW_SCHEMA.items())
}
_INVALID_ROW_CONDITION = " OR ".join(
    _is_type_mismatch(*field) for field in _ROW_FIELDS.values()
)
_ROW_VALUES = ", ".join(
    f"{_json_value(*field)} AS {name}" for name, field in _ROW_FIELDS.items()
)

# All messages with their parsed row and label lists, and a rejection reason if invalid.
MESSAGES = f"""(
    WITH outer_layer AS (SELECT *, {_items("value")} AS halves FROM topic_messages),
    inner_layer AS (
        SELECT *, {_items(_json_value("halves[1]", "string"))} AS row_list,
                  {_items(_json_value("halves[2]", "string"))} AS label_list,
               coalesce(len(halves) = 2 AND len(row_list) + len(label_list) >= 0, false) AS decoded
        FROM outer_layer
    )
    SELECT *, CASE
        WHEN NOT decoded THEN 'bad_json'
        WHEN len(row_list) <> len(label_list) THEN 'count_mismatch'
        WHEN true IN [json_array_length(r) IS DISTINCT FROM 11 FOR r IN row_list] THEN 'bad_width'
        WHEN true IN [{_INVALID_ROW_CONDITION} FOR r IN row_list] THEN 'bad_field'
        WHEN true IN [coalesce(l::VARCHAR, '') NOT IN ('0', '1') FOR l IN label_list]
            THEN 'bad_label' END AS reason
    FROM inner_layer)"""

# Valid messages exploded to one row per transaction.
MESSAGE_ROWS = f"""(
    SELECT message_id, sent_at, pos::INT AS pos, {_ROW_VALUES}, label::BIGINT AS isFraud
    FROM (SELECT message_id, sent_at, unnest(range(len(row_list))) AS pos,
                 unnest(row_list) AS r, unnest(label_list) AS label
          FROM {MESSAGES} WHERE reason IS NULL))"""

_REQUEST_FIELDS = {
    name: (
        f"items[len(names) + 1 - list_position(list_reverse(names), '{name}')]",
        "string" if name == "type" else "double",
    )
    for name in FEATURES
}
_INVALID_REQUEST_CONDITION = " OR ".join(
    _is_type_mismatch(*field) for field in _REQUEST_FIELDS.values()
)
_REQUEST_VALUES = ", ".join(
    f"if(status = 'ok', {_json_value(*field)}, NULL) AS {name}"
    for name, field in _REQUEST_FIELDS.items()
)

# All requests with their validation status and parsed features.
REQUESTS = f"""(
    WITH parsed AS (
        SELECT *, {_try_parse_json("body")} AS document, json_keys(document) AS names,
               json_extract(document, '$.*') AS items
        FROM score_requests
    ), judged AS (
        SELECT *, CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                       WHEN NOT list_has_all(names, {list(FEATURES)}) THEN 'absent_field'
                       WHEN {_INVALID_REQUEST_CONDITION} THEN 'bad_value' ELSE 'ok' END AS status
        FROM parsed
    )
    SELECT request_id, received_at, status, {_REQUEST_VALUES} FROM judged)"""
