"""Reports that link the datasets: registrations to the catalogue, clients to their
vehicles by plate, plate quality, and one reconciliation over all four feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.text import has_plate_form
from forecourt.operators.history import version_history
from forecourt.operators.loads import validate_lines
from forecourt.plans.catalogue import (
    TYPED_CATALOGUE_CTE,
    catalogue_rows,
    checked_catalogue,
    current_catalogue,
    raw_catalogue,
    typed_catalogue,
)
from forecourt.plans.clients import CLIENT_HISTORY_SQL, TYPED_CLIENTS_CTE, checked_clients, client_store, client_versions, typed_clients
from forecourt.plans.marketing import CHECKED_PROSPECTS_CTE, prospect_data_lines
from forecourt.plans.registrations import (
    TYPED_REGISTRATIONS_CTE,
    checked_registrations,
    raw_registrations,
    registration_lines,
    typed_registrations,
)
from forecourt.plans.schemas import CLIENT_FIELDS, MARKETING, VEHICLE_MATCH
from forecourt.session import job
from forecourt.sources.feeds import first_landings


def catalogue_match_keys(spark: SparkSession, base: str) -> DataFrame:
    """Per (brand, model, colour, used flag) of the typed catalogue: the smallest id.

    One row per vehicle description, a bounded dimension; broadcast after its size
    is checked.
    """
    cat = typed_catalogue(catalogue_rows(spark, base)).where(F.col("catalogue_id").isNotNull())
    keys = cat.groupBy(*VEHICLE_MATCH).agg(F.min(F.col("catalogue_id").cast("decimal(20,0)")).alias("_min_id"))
    return keys.select(*VEHICLE_MATCH, F.col("_min_id").cast("string").alias("catalogue_id"))


@job
def registrations_with_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Each typed registration with the smallest matching catalogue id, or NULL."""
    regs = typed_registrations(registration_lines(spark, base))
    keys = catalogue_match_keys(spark, base)
    return regs.join(keys, VEHICLE_MATCH, "left").select("feed_file", "line_no", "catalogue_id")


@job
def unmatched_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Per (brand, model), the typed registrations that match no catalogue entry."""
    regs = typed_registrations(registration_lines(spark, base))
    keys = catalogue_match_keys(spark, base)
    unmatched = regs.join(keys, VEHICLE_MATCH, "left_anti")
    return unmatched.groupBy("marque", "nom").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


@job
def unsold_catalogue_entries(spark: SparkSession, base: str) -> DataFrame:
    """Current catalogue entries that no typed registration matches.

    The registrations are first reduced to their distinct vehicle descriptions
    (partially aggregated before the shuffle), so the anti join reads a small side.
    """
    current = current_catalogue(catalogue_rows(spark, base))
    sold = typed_registrations(registration_lines(spark, base)).select(*VEHICLE_MATCH).distinct()
    return current.join(sold, VEHICLE_MATCH, "left_anti").select("catalogue_id", *VEHICLE_MATCH)


@job
def catalogue_gaps_by_feed_file(spark: SparkSession, base: str) -> DataFrame:
    """Per landed file, the share of its typed registrations that match no catalogue entry.

    Registrations are counted per file and vehicle before they meet the catalogue.
    """
    lines = registration_lines(spark, base)
    vehicles = typed_registrations(lines).groupBy("feed_file", *VEHICLE_MATCH).agg(F.count(F.lit(1)).alias("_k"))
    matched = vehicles.join(catalogue_match_keys(spark, base), VEHICLE_MATCH, "left")
    per_file = matched.groupBy("feed_file").agg(
        F.sum("_k").alias("n"), F.sum(F.when(F.col("catalogue_id").isNull(), F.col("_k")).otherwise(0)).alias("n_unmatched")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n", "n_unmatched")]
    files = first_landings(lines).select("feed_file").join(per_file, "feed_file", "left").select("feed_file", *counts)
    return files.withColumn("share", F.try_divide("n_unmatched", "n").cast("double"))


@job
def client_plate_history(spark: SparkSession, base: str) -> DataFrame:
    """Per plate, its typed registrations in landing order and the clients that claim it."""
    entry = F.struct(F.col("first_landed_at").alias("landed_at"), "feed_file", "line_no", "marque", "nom", "occasion", "prix")
    regs = _plated(typed_registrations(registration_lines(spark, base))).groupBy("immatriculation")
    clients = _plated(typed_clients(client_store(spark, base))).groupBy("immatriculation")
    sold = regs.agg(F.sort_array(F.collect_list(entry)).alias("registrations"))
    claimed = clients.agg(F.sort_array(F.collect_list("client_id")).alias("client_ids"))
    both = sold.join(claimed, "immatriculation", "full_outer")
    empty = lambda c: F.coalesce(c, F.array().cast(both.schema[c].dataType)).alias(c)
    return both.select("immatriculation", empty("registrations"), empty("client_ids"))


@job
def client_vehicle_switches(spark: SparkSession, base: str) -> DataFrame:
    """From which model to which clients move when their plate changes, and how often.

    A plate stands for its latest registration. Versions of a client whose plate has none are passed over.
    """
    regs = _plated(typed_registrations(registration_lines(spark, base)))
    latest = F.max(F.struct("first_landed_at", "feed_file", "line_no", "marque", "nom")).alias("_r")
    vehicles = regs.groupBy("immatriculation").agg(latest).select("immatriculation", F.col("_r.marque").alias("to_marque"), F.col("_r.nom").alias("to_nom"))
    versions = version_history(client_versions(spark, base), "client_id", "changed_at", ["batch_no"], CLIENT_FIELDS)
    known = versions.select("client_id", "version", "immatriculation").join(vehicles, "immatriculation")
    before = F.lag(F.struct("immatriculation", "to_marque", "to_nom")).over(Window.partitionBy("client_id").orderBy("version"))
    moved = known.withColumn("_from", before).where("_from.immatriculation <> immatriculation")
    pair = ["from_marque", "from_nom", "to_marque", "to_nom"]
    moved = moved.select("client_id", F.col("_from.to_marque").alias("from_marque"), F.col("_from.to_nom").alias("from_nom"), "to_marque", "to_nom")
    per_client = moved.groupBy(*pair, "client_id").agg(F.count(F.lit(1)).alias("k"))
    counts = per_client.groupBy(*pair).agg(F.sum("k").cast("bigint").alias("n_switches"), F.count(F.lit(1)).cast("bigint").alias("n_clients"))
    return counts.withColumn("share", F.col("n_switches") / F.sum("n_switches").over(Window.partitionBy(*pair[:2])))


#: What a prospect and a client with the same profile share.
PROFILE = ["age", "sexe", "taux", "situation_familiale", "nb_enfants_a_charge", "deuxieme_voiture"]


@job
def prospect_client_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Accepted prospects whose profile equals that of a typed client, with the number of such clients."""
    prospects = validate_lines(prospect_data_lines(spark, base), MARKETING).where(F.col("reason").isNull())
    profiles = typed_clients(client_store(spark, base)).groupBy(*PROFILE).agg(F.count(F.lit(1)).cast("bigint").alias("n_clients"))
    return prospects.select("marketing_id", *PROFILE).join(profiles, PROFILE).select("marketing_id", "n_clients")


def client_vehicle_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Typed clients joined to typed registrations on the exact plate.

    A sort-merge join on the plate (both sides grow with the data); NULL plates
    never match. Skewed plates are split by adaptive execution.
    """
    clients = typed_clients(client_store(spark, base)).where(F.col("immatriculation").isNotNull())
    regs = typed_registrations(registration_lines(spark, base)).where(F.col("immatriculation").isNotNull())
    c = clients.select(
        "client_id", "immatriculation", "age", "situation_familiale"
    )
    r = regs.select("feed_file", "line_no", "immatriculation", "marque", "nom", "longueur")
    return c.join(r, "immatriculation")


@job
def clients_with_vehicles(spark: SparkSession, base: str) -> DataFrame:
    """Every (client, registration) pair sharing an exact plate."""
    return client_vehicle_pairs(spark, base).select(
        "client_id", "feed_file", "line_no", "immatriculation", "marque", "nom"
    )


@job
def clients_without_registration(spark: SparkSession, base: str) -> DataFrame:
    """Typed clients whose plate no typed registration carries (NULL plates included)."""
    clients = typed_clients(client_store(spark, base))
    plates = (
        typed_registrations(registration_lines(spark, base))
        .where(F.col("immatriculation").isNotNull())
        .select("immatriculation")
        .distinct()
    )
    return clients.join(plates, "immatriculation", "left_anti").select("client_id", "immatriculation")


def _plated(df: DataFrame) -> DataFrame:
    return df.where(F.col("immatriculation").isNotNull())


@job
def average_client_age_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Per (brand, model): distinct owning clients and their mean age.

    Registrations are first reduced to distinct (plate, brand, model), so the join
    yields one row per (client, model) however often a plate was registered: a
    plate held by many clients or registered many times never multiplies rows.
    """
    models = _plated(typed_registrations(registration_lines(spark, base))).select(
        "immatriculation", "marque", "nom"
    ).distinct()
    owners = _plated(typed_clients(client_store(spark, base))).select("client_id", "immatriculation", "age")
    pairs = owners.join(models, "immatriculation")
    return pairs.groupBy("marque", "nom").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_clients"),
        F.avg("age").cast("double").alias("avg_age"),
    )


@job
def vehicle_mix_by_family_status(spark: SparkSession, base: str) -> DataFrame:
    """Per (family status, length class): distinct clients and client-vehicle pairs.

    Registrations are counted per (plate, length class) before the join, so each
    client meets each class of its plate once and pairs are summed, not formed.
    """
    classes = (
        _plated(typed_registrations(registration_lines(spark, base)))
        .groupBy("immatriculation", "longueur")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    owners = _plated(typed_clients(client_store(spark, base))).select(
        "client_id", "immatriculation", "situation_familiale"
    )
    per_client = owners.join(classes, "immatriculation")
    return per_client.groupBy("situation_familiale", "longueur").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_clients"),
        F.sum("_k").cast("bigint").alias("n_pairs"),
    )


@job
def malformed_plates(spark: SparkSession, base: str) -> DataFrame:
    """Plate values without the standard form, per source, with their row counts."""
    regs = typed_registrations(registration_lines(spark, base)).select(
        F.lit("registrations").alias("source"), "immatriculation"
    )
    clients = typed_clients(client_store(spark, base)).select(F.lit("clients").alias("source"), "immatriculation")
    plates = regs.unionByName(clients).where(
        F.col("immatriculation").isNotNull() & ~has_plate_form("immatriculation")
    )
    return plates.groupBy("source", "immatriculation").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def _outcomes(name: str, checked: DataFrame) -> DataFrame:
    return checked.agg(
        F.count(F.lit(1)).cast("bigint").alias("source_rows"),
        F.count(F.when(F.col("reason").isNull(), 1)).cast("bigint").alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).cast("bigint").alias("rejected"),
    ).select(F.lit(name).alias("dataset"), "source_rows", "accepted", "rejected")


@job
def reconcile_all_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Source, accepted and rejected rows of the four datasets; accepted plus rejected
    equals source rows by construction, since each row gets exactly one outcome."""
    parts = [
        _outcomes("prospects", validate_lines(prospect_data_lines(spark, base), MARKETING)),
        _outcomes("clients", checked_clients(client_store(spark, base))),
        _outcomes("catalogue", checked_catalogue(raw_catalogue(catalogue_rows(spark, base)))),
        _outcomes("registrations", checked_registrations(raw_registrations(registration_lines(spark, base)))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----------------------------------------------------------------- reference SQL
# DuckDB queries over the same tables, used by the tests as an independent check.

#: Typed registrations (``reg_typed``), typed catalogue (``cat_typed``, ``cat_current``)
#: and typed clients (``cli_typed``) in one WITH clause.
LINKED_CTE = (
    TYPED_REGISTRATIONS_CTE
    + ",\n"
    + TYPED_CATALOGUE_CTE[len("WITH ") :]
    + ",\n"
    + TYPED_CLIENTS_CTE[len("WITH ") :]
    + """,
pairs AS (
  SELECT c.client_id, r.feed_file, r.line_no, r.immatriculation, r.marque, r.nom, r.longueur,
         c.age, c.situation_familiale
  FROM cli_typed c JOIN reg_typed r ON c.immatriculation = r.immatriculation
)"""
)

_MATCH = " AND ".join(f"r.{c} = k.{c}" for c in VEHICLE_MATCH)

REGISTRATIONS_WITH_CATALOGUE_SQL = f"""{LINKED_CTE}
SELECT r.feed_file, r.line_no, CAST(min(CAST(k.catalogue_id AS BIGINT)) AS VARCHAR) AS catalogue_id
FROM reg_typed r LEFT JOIN (SELECT * FROM cat_typed WHERE catalogue_id IS NOT NULL) k ON {_MATCH}
GROUP BY r.feed_file, r.line_no"""
UNMATCHED_REGISTRATIONS_SQL = f"""{LINKED_CTE}
SELECT marque, nom, count(*) AS n FROM reg_typed r
WHERE NOT EXISTS (SELECT 1 FROM cat_typed k WHERE k.catalogue_id IS NOT NULL AND {_MATCH})
GROUP BY marque, nom"""
UNSOLD_CATALOGUE_ENTRIES_SQL = f"""{LINKED_CTE}
SELECT catalogue_id, marque, nom, couleur, occasion FROM cat_current k
WHERE NOT EXISTS (SELECT 1 FROM reg_typed r WHERE {_MATCH})"""
CLIENTS_WITH_VEHICLES_SQL = f"{LINKED_CTE} SELECT client_id, feed_file, line_no, immatriculation, marque, nom FROM pairs"
CLIENTS_WITHOUT_REGISTRATION_SQL = f"""{LINKED_CTE}
SELECT client_id, immatriculation FROM cli_typed c
WHERE NOT EXISTS (SELECT 1 FROM reg_typed r WHERE r.immatriculation = c.immatriculation)"""
AVERAGE_CLIENT_AGE_BY_MODEL_SQL = f"""{LINKED_CTE}
SELECT marque, nom, count(*) AS n_clients, avg(age) AS avg_age
FROM (SELECT DISTINCT marque, nom, client_id, age FROM pairs) GROUP BY marque, nom"""
VEHICLE_MIX_BY_FAMILY_STATUS_SQL = f"""{LINKED_CTE}
SELECT situation_familiale, longueur, count(DISTINCT client_id) AS n_clients, count(*) AS n_pairs
FROM pairs GROUP BY situation_familiale, longueur"""
MALFORMED_PLATES_SQL = f"""{LINKED_CTE}
SELECT source, immatriculation, count(*) AS n FROM (
  SELECT 'registrations' AS source, immatriculation FROM reg_typed
  UNION ALL SELECT 'clients', immatriculation FROM cli_typed)
WHERE immatriculation IS NOT NULL AND NOT regexp_full_match(immatriculation, '[0-9]{{3,4}} [A-Z]{{2}} [0-9]{{2}}')
GROUP BY source, immatriculation"""
RECONCILE_ALL_FEEDS_SQL = (
    CHECKED_PROSPECTS_CTE
    + ",\n"
    + LINKED_CTE[len("WITH ") :]
    + """
SELECT 'prospects' AS dataset, count(*) AS source_rows, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM mkt_checked
UNION ALL SELECT 'clients', count(*), count(*) FILTER (WHERE reason IS NULL), count(*) FILTER (WHERE reason IS NOT NULL)
FROM cli_checked
UNION ALL SELECT 'catalogue', count(*), count(*) FILTER (WHERE reason IS NULL), count(*) FILTER (WHERE reason IS NOT NULL)
FROM cat_checked
UNION ALL SELECT 'registrations', count(*), count(*) FILTER (WHERE reason IS NULL), count(*) FILTER (WHERE reason IS NOT NULL)
FROM reg_checked"""
)
_MATCHED = " AND ".join(f"k.{c} = r.{c}" for c in VEHICLE_MATCH)
CATALOGUE_GAPS_BY_FEED_FILE_SQL = f"""{LINKED_CTE},
found AS (
  SELECT feed_file, EXISTS (SELECT 1 FROM cat_typed k WHERE k.catalogue_id IS NOT NULL AND {_MATCHED}) AS known FROM reg_typed r)
SELECT f.feed_file, count(known) AS n, count(*) FILTER (WHERE NOT known) AS n_unmatched,
       CASE WHEN count(known) > 0 THEN (count(*) FILTER (WHERE NOT known))::DOUBLE / count(known) END AS share
FROM (SELECT DISTINCT feed_file FROM registration_lines) f LEFT JOIN found USING (feed_file) GROUP BY f.feed_file"""
CLIENT_PLATE_HISTORY_SQL = f"""{LINKED_CTE},
sold AS (
  SELECT immatriculation, list((first_landed_at, feed_file, line_no, marque, nom, occasion, prix)
    ORDER BY first_landed_at, feed_file, line_no) AS registrations
  FROM reg_typed WHERE immatriculation IS NOT NULL GROUP BY immatriculation),
claimed AS (
  SELECT immatriculation, list(client_id ORDER BY client_id) AS client_ids
  FROM cli_typed WHERE immatriculation IS NOT NULL GROUP BY immatriculation)
SELECT immatriculation, coalesce(registrations, []) AS registrations, coalesce(client_ids, []) AS client_ids
FROM sold FULL JOIN claimed USING (immatriculation)"""
PROSPECT_CLIENT_OVERLAP_SQL = f"""{CHECKED_PROSPECTS_CTE}, {TYPED_CLIENTS_CTE.removeprefix("WITH ")}
SELECT marketing_id, count(*) AS n_clients
FROM mkt_checked p JOIN cli_typed c ON {" AND ".join(f"p.{c} = c.{c}" for c in PROFILE)}
WHERE p.reason IS NULL GROUP BY marketing_id"""
CLIENT_VEHICLE_SWITCHES_SQL = f"""{LINKED_CTE},
vehicles AS (
  SELECT * FROM (SELECT immatriculation, marque, nom, row_number() OVER (
      PARTITION BY immatriculation ORDER BY first_landed_at DESC, feed_file DESC, line_no DESC) AS r
    FROM reg_typed WHERE immatriculation IS NOT NULL) WHERE r = 1),
steps AS (
  SELECT client_id, h.immatriculation AS plate, lag(h.immatriculation) OVER w AS from_plate, lag(v.marque) OVER w AS from_marque,
         lag(v.nom) OVER w AS from_nom, v.marque AS to_marque, v.nom AS to_nom
  FROM ({CLIENT_HISTORY_SQL}) h JOIN vehicles v ON v.immatriculation = h.immatriculation
  WINDOW w AS (PARTITION BY client_id ORDER BY version))
SELECT from_marque, from_nom, to_marque, to_nom, count(*) AS n_switches, count(DISTINCT client_id) AS n_clients,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY from_marque, from_nom) AS share
FROM steps WHERE from_plate <> plate GROUP BY from_marque, from_nom, to_marque, to_nom"""
