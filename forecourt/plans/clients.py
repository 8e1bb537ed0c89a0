"""Clients: keyed ingestion of the client feed, the keyed table and its typed view.

Client files carry seven fields and no id; the loader numbers stored lines 1, 2, 3
... in feed order and stores the fields as text, unchecked, in a keyed table. The
warehouse reads that table through a typed view. Changes to clients arrive in
weekly batches and are merged by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.text import drop_trailing_cr, split_fields
from forecourt.operators.history import version_history
from forecourt.operators.loads import ingest_keyed, keyed_buckets, upsert_table
from forecourt.operators.merge import latest_per_key, merge_summary
from forecourt.operators.summaries import count_rows, format_rows, lookup_by_key, outcome_table, preview
from forecourt.operators.tables import declare_external, replace_table_rows
from forecourt.operators.validate import VIEW_CHECKS, coerce_and_check
from forecourt.operators.views import federated_view, view_rejects
from forecourt.plans.schemas import CLIENT_FIELDS, CLIENT_VIEW, table_path
from forecourt.plans.sqltext import checked_cte, data_lines_cte
from forecourt.session import job, unique_name, work_dir
from forecourt.sources.feeds import data_lines, first_landings, read_line_table
from forecourt.sources.keyed import scan_keyed_table

KEY = "client_id"
STORE_COLUMNS = [KEY, *CLIENT_FIELDS]

#: Field names as the client display prints them.
DISPLAY_NAMES = [
    ("clientid", KEY),
    ("age", "age"),
    ("sexe", "sexe"),
    ("taux", "taux"),
    ("situationfamiliale", "situation_familiale"),
    ("nbenfantsacharge", "nb_enfants_a_charge"),
    ("deuxiemeVoiture", "deuxieme_voiture"),
    ("immatriculation", "immatriculation"),
]

#: Outcomes of a keyed client ingestion, per row of the landed feed.
INGEST_OUTCOMES = ["header", "redelivered", "short", "stored"]


def client_store(spark: SparkSession, base: str) -> DataFrame:
    """The keyed client table as stored: an integer key and seven text fields."""
    return scan_keyed_table(spark, table_path(base, "client_store")).select(*STORE_COLUMNS)


def client_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_line_table(spark, table_path(base, "client_lines"))


def client_updates(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "client_updates"))


def checked_clients(store: DataFrame) -> DataFrame:
    """Stored rows under warehouse types, with ``reason`` and ``column`` for failures."""
    return coerce_and_check(store, CLIENT_VIEW, VIEW_CHECKS, keep=[KEY])


def typed_clients(store: DataFrame) -> DataFrame:
    return checked_clients(store).where(F.col("reason").isNull()).drop("reason", "column")


@job
def clients_typed_view(spark: SparkSession, base: str) -> DataFrame:
    """The typed client view, registered as ``clients_typed``."""
    return federated_view("clients_typed", client_store(spark, base), CLIENT_VIEW, keep=[KEY])


@job
def client_view_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Stored clients the typed view leaves out, with reason and column."""
    return view_rejects(client_store(spark, base), CLIENT_VIEW, keep=[KEY]).select(KEY, "reason", "column")


@job
def count_clients(spark: SparkSession, base: str) -> DataFrame:
    """Clients held in the keyed table, whatever their values."""
    return count_rows(client_store(spark, base))


@job
def preview_clients(spark: SparkSession, base: str) -> DataFrame:
    """The nine smallest keys, in key order (a per-task top-nine, then a merge)."""
    return preview(client_store(spark, base), 9, order=[KEY])


@job
def lookup_client_by_id(spark: SparkSession, base: str, client_id: int = 7) -> DataFrame:
    """The stored client with that key, or nothing; the filter reaches the scan."""
    return lookup_by_key(client_store(spark, base), KEY, client_id)


@job
def display_client_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each stored client as its one-line display text."""
    return format_rows(client_store(spark, base), "Client", DISPLAY_NAMES, keep=[KEY])


@job
def second_car_rate_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Share of typed clients with a second car (exactly TRUE) per family status."""
    typed = typed_clients(client_store(spark, base))
    return typed.groupBy("situation_familiale").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_clients"),
        F.count(F.when(F.col("deuxieme_voiture") == "TRUE", 1)).cast("bigint").alias("n_second_car"),
    ).withColumn("share", (F.col("n_second_car") / F.col("n_clients")).cast("double"))


@job
def shared_client_plates(spark: SparkSession, base: str) -> DataFrame:
    """Plates claimed by at least two typed clients, with the smallest of their ids."""
    typed = typed_clients(client_store(spark, base)).where(F.col("immatriculation").isNotNull())
    return (
        typed.groupBy("immatriculation")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_clients"), F.min(KEY).alias("min_client_id"))
        .where(F.col("n_clients") >= 2)
    )


# ---------------------------------------------------------------- keyed ingestion


def ingest_into(spark: SparkSession, lines: DataFrame, table: str, root: str) -> DataFrame:
    """Ingest a client feed into ``table`` (created if absent) and return the table."""
    ingest_keyed(spark, data_lines(lines), table, KEY, CLIENT_FIELDS, root)
    return spark.table(table)


@job
def ingest_clients_keyed(spark: SparkSession, base: str) -> DataFrame:
    """Load the client feed into a new keyed table under dense generated keys."""
    root = work_dir(spark, "client-keyed")
    return ingest_into(spark, client_lines(spark, base), unique_name("clients_keyed"), root)


@job
def reingest_clients_over_store(spark: SparkSession, base: str) -> DataFrame:
    """Run the keyed load again over the existing store: keys restart at 1.

    The store is declared as an external table over its files and the load writes a
    new version beside the working folder, so the existing files are never changed.
    """
    name = unique_name("client_store")
    declare_external(spark, name, table_path(base, "client_store"))
    root = work_dir(spark, "client-reingest")
    return ingest_into(spark, client_lines(spark, base), name, root)


@job
def clients_end_to_end(spark: SparkSession, base: str) -> DataFrame:
    """Feed to keyed table to typed view, in one job; the view is ``clients_end_to_end``."""
    root = work_dir(spark, "client-end-to-end")
    table = ingest_into(spark, client_lines(spark, base), unique_name("clients_keyed"), root)
    typed = typed_clients(table)
    typed.createOrReplaceTempView("clients_end_to_end")
    return typed


@job
def client_ingest_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every feed row's outcome in a keyed ingestion: header, redelivered, short or stored."""
    lines = client_lines(spark, base)
    firsts = first_landings(lines).withColumnRenamed("feed_file", "_f")
    rows = lines.join(firsts, lines["feed_file"] == firsts["_f"])
    n_fields = F.size(split_fields(drop_trailing_cr("line")))
    outcome = (
        F.when(F.col("landed_at") != F.col("first_landed_at"), "redelivered")
        .when(F.col("line_no") == 1, "header")
        .when(n_fields < len(CLIENT_FIELDS), "short")
        .otherwise("stored")
    )
    counts = rows.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
    return outcome_table(spark, INGEST_OUTCOMES, counts)


@job
def split_client_fields_tokenized(spark: SparkSession, base: str) -> DataFrame:
    """Per data line: fields kept empty, non-empty tokens and the seventh token."""
    d = data_lines(client_lines(spark, base))
    parts = d.select(
        "feed_file",
        "line_no",
        split_fields("line").alias("_fields"),
        split_fields("line", drop_empty=True).alias("_tokens"),
    )
    return parts.select(
        "feed_file",
        "line_no",
        F.size("_fields").cast("int").alias("n_fields"),
        F.size("_tokens").cast("int").alias("n_tokens"),
        F.get("_tokens", 6).alias("seventh_token"),
    )


# ---------------------------------------------------------------- change merges

#: Winner orders: by change time (a late change never overrides a newer one), or by
#: arrival batch (as repeated puts behave).
BY_CHANGE_TIME = ["changed_at", "batch_no"]
BY_ARRIVAL = ["batch_no", "changed_at"]


def merge_changes(spark: SparkSession, base: str, order: list[str]) -> DataFrame:
    """Merge client changes into a keyed table declared over the store; staged."""
    name = unique_name("client_store")
    declare_external(spark, name, table_path(base, "client_store"))
    winners = latest_per_key(client_updates(spark, base), KEY, order, CLIENT_FIELDS)
    changes = winners.select(KEY, *CLIENT_FIELDS, "changed_at")
    upsert_table(spark, name, changes, KEY, CLIENT_FIELDS, work_dir(spark, "client-merge"), carry=["changed_at"])
    return spark.table(name)


@job
def upsert_clients(spark: SparkSession, base: str) -> DataFrame:
    """Each changed id takes its latest change by change time; others stay."""
    return merge_changes(spark, base, BY_CHANGE_TIME)


@job
def upsert_clients_by_arrival(spark: SparkSession, base: str) -> DataFrame:
    """Each changed id takes the change of its latest batch, even a late one."""
    return merge_changes(spark, base, BY_ARRIVAL)


HISTORY_COLUMNS = [KEY, "version", "valid_from", "valid_to", *CLIENT_FIELDS]


def write_client_history(spark: SparkSession, changes: DataFrame, table: str, root: str) -> None:
    """Bring the history table up to date with ``changes``, creating it if absent.

    ``changes`` has the key, ``changed_at``, ``batch_no`` and the seven fields; rows of a first load
    have null times. The table keeps each version's batch, which later changes of the same
    time are compared with. It is replaced only once its new version is written.
    """
    known = [KEY, "changed_at", "batch_no", *CLIENT_FIELDS]
    if spark.catalog.tableExists(table):
        changes = changes.select(*known).union(spark.table(table).withColumnRenamed("valid_from", "changed_at").select(*known))
    history = version_history(changes, KEY, "changed_at", ["batch_no"], CLIENT_FIELDS)
    replace_table_rows(spark, table, history, f"{root.rstrip('/')}/data", bucket_by=(KEY, keyed_buckets(spark, table)))


def client_versions(spark: SparkSession, base: str) -> DataFrame:
    """Stored clients, without a time, and all changes to them."""
    first = client_store(spark, base).withColumns({"changed_at": F.lit(None).cast("timestamp_ntz"), "batch_no": F.lit(None).cast("int")})
    return first.unionByName(client_updates(spark, base).select(*STORE_COLUMNS, "changed_at", "batch_no"))


@job
def client_history(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Every version of each client with its period of validity, stored as ``table`` or under a new name.

    :func:`forecourt.operators.history.as_of` reads the clients as they were at a given time.
    """
    name = table or unique_name("client_history")
    write_client_history(spark, client_versions(spark, base), name, work_dir(spark, "client-history"))
    return spark.table(name).select(*HISTORY_COLUMNS)


@job
def client_merge_counts(spark: SparkSession, base: str) -> DataFrame:
    """Change rows and keys received, inserted, replaced, equal, untouched and total."""
    store = client_store(spark, base)
    updates = client_updates(spark, base)
    winners = latest_per_key(updates, KEY, BY_CHANGE_TIME, CLIENT_FIELDS)
    return merge_summary(store, updates, winners, KEY, CLIENT_FIELDS)


@job
def client_change_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per client: changes, distinct changes, batches, period and late changes.

    A change is late when an earlier batch of the same client already holds a later
    change time. The running maximum is taken over one row per (client, batch), a
    bounded window however many changes a client has, and joined back to change
    counts pre-aggregated per (client, batch, time).
    """
    updates = client_updates(spark, base)
    cols = updates.columns
    per_client = updates.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_changes"),
        F.countDistinct(F.struct(*cols)).cast("bigint").alias("n_distinct"),
        F.countDistinct("batch_no").cast("bigint").alias("n_batches"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"),
    )
    per_batch = updates.groupBy(KEY, "batch_no").agg(F.max("changed_at").alias("_batch_max"))
    earlier = Window.partitionBy(KEY).orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    bars = per_batch.select(KEY, "batch_no", F.max("_batch_max").over(earlier).alias("_bar"))
    per_time = updates.groupBy(KEY, "batch_no", "changed_at").agg(F.count(F.lit(1)).alias("_k"))
    late = (
        per_time.join(bars, [KEY, "batch_no"])
        .where(F.col("changed_at") < F.col("_bar"))
        .groupBy(KEY)
        .agg(F.sum("_k").cast("bigint").alias("late"))
    )
    return per_client.join(late, KEY, "left").select(
        KEY,
        "n_changes",
        "n_distinct",
        "n_batches",
        "first_changed_at",
        "last_changed_at",
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
    )


# ----------------------------------------------------------------- reference SQL
# DuckDB queries over the same tables, used by the tests as an independent check.

_F = ", ".join(CLIENT_FIELDS)
_CLI_CHECKED = checked_cte("client_store", "cli_checked", CLIENT_VIEW, [KEY], ["type", "width"])

#: CTEs ``cli_checked`` and ``cli_typed`` over the stored clients.
TYPED_CLIENTS_CTE = f"""WITH {_CLI_CHECKED},
cli_typed AS (SELECT * FROM cli_checked WHERE reason IS NULL)"""

CLIENTS_TYPED_VIEW_SQL = f"{TYPED_CLIENTS_CTE} SELECT {KEY}, {_F} FROM cli_typed"
CLIENT_VIEW_REJECTS_SQL = f'{TYPED_CLIENTS_CTE} SELECT {KEY}, reason, "column" FROM cli_checked WHERE reason IS NOT NULL'
COUNT_CLIENTS_SQL = "SELECT count(*) AS n FROM client_store"
PREVIEW_CLIENTS_SQL = f"SELECT {KEY}, {_F} FROM client_store ORDER BY {KEY} LIMIT 9"
LOOKUP_CLIENT_BY_ID_SQL = f"SELECT {KEY}, {_F} FROM client_store WHERE {KEY} = 7"
DISPLAY_CLIENT_ROWS_SQL = (
    f"SELECT {KEY}, 'Client row : { '{' } ' || "
    + " || ' - ' || ".join(f"'{label}: ' || coalesce(CAST({col} AS VARCHAR), 'null')" for label, col in DISPLAY_NAMES)
    + " || '}' AS line FROM client_store"
)
SECOND_CAR_RATE_BY_STATUS_SQL = f"""{TYPED_CLIENTS_CTE}
SELECT situation_familiale, count(*) AS n_clients, count(*) FILTER (WHERE deuxieme_voiture = 'TRUE') AS n_second_car,
       (count(*) FILTER (WHERE deuxieme_voiture = 'TRUE'))::DOUBLE / count(*) AS share
FROM cli_typed GROUP BY situation_familiale"""
SHARED_CLIENT_PLATES_SQL = f"""{TYPED_CLIENTS_CTE}
SELECT immatriculation, count(*) AS n_clients, min({KEY}) AS min_client_id
FROM cli_typed WHERE immatriculation IS NOT NULL GROUP BY immatriculation HAVING count(*) >= 2"""

_CLI_LINES = data_lines_cte("client_lines", "cli_lines")

#: CTE ``cli_keyed``: the keyed ingestion of the client feed (ids 1, 2, 3 ...).
KEYED_CLIENTS_CTE = f"""WITH {_CLI_LINES},
cli_split AS (SELECT *, string_split(line, ',') AS _f FROM cli_lines),
cli_keyed AS (
  SELECT row_number() OVER (ORDER BY first_landed_at, feed_file, line_no) AS {KEY},
         {', '.join(f'_f[{i + 1}] AS {c}' for i, c in enumerate(CLIENT_FIELDS))}
  FROM cli_split WHERE len(_f) >= {len(CLIENT_FIELDS)}
)"""

INGEST_CLIENTS_KEYED_SQL = f"{KEYED_CLIENTS_CTE} SELECT {KEY}, {_F} FROM cli_keyed"
REINGEST_CLIENTS_OVER_STORE_SQL = f"""{KEYED_CLIENTS_CTE}
SELECT {KEY}, {_F} FROM cli_keyed
UNION ALL
SELECT {KEY}, {_F} FROM client_store WHERE {KEY} NOT IN (SELECT {KEY} FROM cli_keyed)"""
CLIENTS_END_TO_END_SQL = f"""{KEYED_CLIENTS_CTE},
{checked_cte("cli_keyed", "e2e_checked", CLIENT_VIEW, [KEY], ["type", "width"])}
SELECT {KEY}, {_F} FROM e2e_checked WHERE reason IS NULL"""
CLIENT_INGEST_COUNTS_SQL = f"""WITH f AS (SELECT feed_file, min(landed_at) AS first_landed_at FROM client_lines GROUP BY feed_file),
o AS (
  SELECT CASE WHEN l.landed_at <> f.first_landed_at THEN 'redelivered'
              WHEN l.line_no = 1 THEN 'header'
              WHEN len(string_split(CASE WHEN suffix(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END, ',')) < 7 THEN 'short'
              ELSE 'stored' END AS outcome
  FROM client_lines l JOIN f USING (feed_file))
SELECT k.outcome, coalesce(c.n, 0) AS n
FROM (VALUES ('header'), ('redelivered'), ('short'), ('stored')) k(outcome)
LEFT JOIN (SELECT outcome, count(*) AS n FROM o GROUP BY outcome) c USING (outcome)"""
SPLIT_CLIENT_FIELDS_TOKENIZED_SQL = f"""WITH {_CLI_LINES}
SELECT feed_file, line_no, len(string_split(line, ',')) AS n_fields,
       len(list_filter(string_split(line, ','), lambda x: x <> '')) AS n_tokens,
       list_filter(string_split(line, ','), lambda x: x <> '')[7] AS seventh_token
FROM cli_lines"""


def _upsert_sql(order: str) -> str:
    return f"""WITH w AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY {order},
      {', '.join(f'{c} DESC NULLS LAST' for c in CLIENT_FIELDS)}) AS _r
    FROM client_updates) WHERE _r = 1)
SELECT {KEY}, {_F}, changed_at FROM w
UNION ALL
SELECT {KEY}, {_F}, NULL::TIMESTAMP AS changed_at FROM client_store WHERE {KEY} NOT IN (SELECT {KEY} FROM w)"""


UPSERT_CLIENTS_SQL = _upsert_sql("changed_at DESC, batch_no DESC")
UPSERT_CLIENTS_BY_ARRIVAL_SQL = _upsert_sql("batch_no DESC, changed_at DESC")
CLIENT_HISTORY_SQL = f"""WITH c AS (
  SELECT {KEY}, changed_at AS valid_from, batch_no, {_F} FROM client_updates
  UNION ALL SELECT {KEY}, NULL, NULL, {_F} FROM client_store),
v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {KEY}, valid_from ORDER BY batch_no DESC,
      {', '.join(f'{c} DESC NULLS LAST' for c in CLIENT_FIELDS)}) AS _r FROM c) WHERE _r = 1)
SELECT {KEY}, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to, {_F}
FROM v WINDOW w AS (PARTITION BY {KEY} ORDER BY valid_from NULLS FIRST)"""
CLIENT_MERGE_COUNTS_SQL = f"""WITH w AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY changed_at DESC, batch_no DESC,
      {', '.join(f'{c} DESC NULLS LAST' for c in CLIENT_FIELDS)}) AS _r
    FROM client_updates) WHERE _r = 1)
SELECT (SELECT count(*) FROM client_updates) AS update_rows,
       (SELECT count(DISTINCT {KEY}) FROM client_updates) AS update_keys,
       (SELECT count(*) FROM w WHERE {KEY} NOT IN (SELECT {KEY} FROM client_store)) AS inserted,
       (SELECT count(*) FROM w JOIN client_store s USING ({KEY})) AS replaced,
       (SELECT count(*) FROM w JOIN client_store s USING ({KEY})
         WHERE {' AND '.join(f'w.{c} IS NOT DISTINCT FROM s.{c}' for c in CLIENT_FIELDS)}) AS same_values,
       (SELECT count(*) FROM client_store WHERE {KEY} NOT IN (SELECT {KEY} FROM w)) AS untouched,
       (SELECT count(*) FROM client_store WHERE {KEY} NOT IN (SELECT {KEY} FROM w)) + (SELECT count(*) FROM w) AS rows_after"""
CLIENT_CHANGE_SUMMARY_SQL = f"""WITH u AS (
  SELECT *, max(changed_at) OVER (PARTITION BY {KEY} ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _bar
  FROM client_updates)
SELECT {KEY}, count(*) AS n_changes,
       count(DISTINCT ({KEY}, batch_no, changed_at, {_F})) AS n_distinct,
       count(DISTINCT batch_no) AS n_batches, min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at,
       count(*) FILTER (WHERE changed_at < _bar) AS late
FROM u GROUP BY {KEY}"""
