"""Type conversion, width rules and constraints, with a reason for every reject.

Checks never drop rows. Each row gets ``reason`` (the first failing check, in
:data:`CHECK_ORDER`) and ``column`` (the first failing column of that check, in spec
order, named as the spec spells it), both NULL for a valid row. :func:`split_outcomes`
then divides the rows. The checks are narrow projections of built-in expressions,
with no shuffle; only the primary-key rule needs an aggregate, which is combined
map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import DECIMAL_PATTERN
from forecourt.spec import TableSpec

#: The order in which checks are applied; the first failing one names the reject.
CHECK_ORDER = ("arity", "not_null", "type", "width", "range", "domain", "duplicate_key")

#: Checks of a warehouse view over raw text: types first, then widths.
VIEW_CHECKS = ("type", "width")

#: Separates the check from the column in the combined outcome text.
_SEP = "|"

#: Checks of a constrained table load, before the primary-key rule.
LOAD_CHECKS = ("arity", "not_null", "type", "width", "range", "domain")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def coerce_and_check(
    df: DataFrame,
    spec: TableSpec,
    checks: tuple[str, ...] = VIEW_CHECKS,
    n_fields: str | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Convert the spec's raw text columns and evaluate ``checks`` in order.

    ``df`` holds one text column per spec column (already bound by position). Empty
    text is treated as NULL. The result has ``keep`` columns, the converted spec
    columns (ints for NUMBER(p), text unchanged otherwise), ``reason`` and ``column``.
    ``n_fields`` names a field-count column for the ``arity`` check.

    The work is done in a few narrow projections (cleaned text, the parts of each
    number, converted values, one flag per check and column, then the outcome), so
    each expression is evaluated once per row and the generated code stays small.
    Each projection is written as SQL expression text and sent to the JVM in one
    call, which keeps planning cheap for wide specs.
    """
    keep = list(keep or [])
    carried = keep + ([n_fields] if n_fields and n_fields not in keep else [])
    base = [_q(k) for k in carried]
    numbers = [c for c in spec.columns if c.is_number]

    # 1. empty text as NULL; numbers also trimmed of spaces
    stage = base + [f"nullif({_q(c.name)}, '') AS {_q(c.name)}" for c in spec.columns]
    stage += [f"trim(nullif({_q(c.name)}, '')) AS {_q('_t_' + c.name)}" for c in numbers]
    df = df.selectExpr(*stage)

    # 2. the parts of each number; the digits count only where the text is a decimal number,
    #    so plain trimming finds them
    stage = base + [_q(c.name) for c in spec.columns]
    for c in numbers:
        t = _q("_t_" + c.name)
        stage += [
            f"{t} RLIKE r'{DECIMAL_PATTERN}' AS {_q('_dec_' + c.name)}",
            f"startswith({t}, '-') AS {_q('_neg_' + c.name)}",
            f"ltrim('0', ltrim('+-', substring_index({t}, '.', 1))) AS {_q('_dig_' + c.name)}",
            f"instr({t}, '.') > 0 AND substring(substring_index({t}, '.', -1), 1, 1) >= '5' AS {_q('_up_' + c.name)}",
        ]
    df = df.selectExpr(*stage)

    # 3. converted values, NULL flags on the text and type-failure flags
    stage = list(base)
    for c in spec.columns:
        x = _q(c.name)
        if not c.nullable:
            stage.append(f"{x} IS NULL AS {_q('_null_' + c.name)}")
        if c.is_number:
            dig = _q("_dig_" + c.name)
            magnitude = f"(coalesce(try_cast(nullif({dig}, '') AS INT), 0) + CASE WHEN {_q('_up_' + c.name)} THEN 1 ELSE 0 END)"
            ok = f"({_q('_dec_' + c.name)} AND length({dig}) <= {c.precision} AND {magnitude} < {10 ** c.precision})"
            signed = f"CASE WHEN {_q('_neg_' + c.name)} THEN -{magnitude} ELSE {magnitude} END"
            stage.append(f"CASE WHEN {x} IS NOT NULL AND {ok} THEN CAST({signed} AS INT) END AS {x}")
            stage.append(f"{x} IS NOT NULL AND NOT coalesce({ok}, false) AS {_q('_type_' + c.name)}")
        else:
            stage.append(x)
    df = df.selectExpr(*stage)

    # 4. one boolean per (check, column) that can fail
    flags: list[tuple[str, str, str | None]] = []
    stage = base + [_q(c.name) for c in spec.columns]
    for check in checks:
        if check == "arity":
            if n_fields is None:
                raise ValueError("the arity check needs a field-count column")
            stage.append(f"{_q(n_fields)} < {len(spec.columns)} AS `_f_arity`")
            flags.append(("arity", "_f_arity", None))
            continue
        for c in spec.columns:
            x = _q(c.name)
            cond = None
            if check == "not_null" and not c.nullable:
                cond = _q("_null_" + c.name)  # flagged on the text, before conversion
            elif check == "type" and c.is_number:
                cond = _q("_type_" + c.name)
            elif check == "width" and not c.is_number and c.width is not None:
                cond = f"{x} IS NOT NULL AND length({x}) > {c.width}"
            elif check == "range" and (c.lo is not None or c.hi is not None):
                bounds = []
                if c.lo is not None:
                    bounds.append(f"{x} < {c.lo}")
                if c.hi is not None:
                    bounds.append(f"{x} > {c.hi}")
                cond = f"{x} IS NOT NULL AND ({' OR '.join(bounds)})"
            elif check == "domain" and c.domain is not None:
                cond = f"{x} IS NOT NULL AND NOT ({x} IN ({', '.join(_lit(d) for d in c.domain)}))"
            if cond is not None:
                flag = f"_f_{check}_{c.name}"
                stage.append(f"{cond} AS {_q(flag)}")
                flags.append((check, flag, c.report_name))
    df = df.selectExpr(*stage)

    # 5. the first failing (check, column) in order names the outcome. Each flag is
    #    referenced once, so the expression stays linear in the number of checks
    #    even where the optimizer inlines it (for example into a pushed-down filter).
    cases = [f"CASE WHEN {_q(flag)} THEN {_lit(check + _SEP + (name or ''))} END" for check, flag, name in flags]
    outcome = f"coalesce({', '.join(cases)})" if cases else "CAST(NULL AS STRING)"
    out = [_q(k) for k in keep] + [_q(c.name) for c in spec.columns]
    df = df.selectExpr(*out, f"{outcome} AS `_outcome`")
    df = df.selectExpr(
        *out,
        f"substring_index(`_outcome`, '{_SEP}', 1) AS `reason`",
        f"nullif(substring_index(`_outcome`, '{_SEP}', -1), '') AS `column`",
    )
    return fence(df, keep)


def fence(df: DataFrame, keep: list[str]) -> DataFrame:
    """Stop filters on ``df``'s columns, but for ``keep``, from being pushed into the projections below.

    The optimizer pushes a filter below a projection by substituting the projected
    expressions into the condition. For validation outcomes that would evaluate every
    conversion and check inside the filter, nested once per reference, and again
    after it. A one-row ``inline`` generator is a node that a filter on its output
    cannot cross, so each check runs exactly once per row. The ``keep`` columns stay
    outside it, so filters on them reach the scan.
    """
    checked = ", ".join(_q(c) for c in df.columns if c not in keep)
    return df.selectExpr(*[_q(k) for k in keep], f"inline(array(struct({checked})))")


def check_primary_key(
    df: DataFrame,
    key: str,
    order: list[str],
    label: str | None = None,
) -> DataFrame:
    """Among otherwise valid rows, the first by ``order`` keeps the key; later ones
    become ``duplicate_key`` rejects.

    The first holder of each key is found with a grouped ``min`` (partially
    aggregated before the shuffle, so a hot key costs one row per task) and joined
    back on the key; adaptive execution broadcasts it when it is small and splits
    skewed key partitions when it is not.
    """
    order_key = F.struct(*[F.col(c) for c in order])
    firsts = (
        df.where(F.col("reason").isNull() & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(order_key).alias("_first_holder"))
    )
    joined = df.join(firsts, on=key, how="left")
    dup = F.col("reason").isNull() & F.col("_first_holder").isNotNull() & (order_key != F.col("_first_holder"))
    return (
        joined.withColumn("column", F.when(dup, F.lit(label or key)).otherwise(F.col("column")))
        .withColumn("reason", F.when(dup, F.lit("duplicate_key")).otherwise(F.col("reason")))
        .drop("_first_holder")
    )


def split_outcomes(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects): rows without and with a reason."""
    return df.where(F.col("reason").isNull()), df.where(F.col("reason").isNotNull())


class RejectLimitExceeded(RuntimeError):
    """Raised when a load has more rejects than its limit allows."""

    def __init__(self, rejected: int, max_errors: int):
        super().__init__(f"{rejected} rejected records exceed the limit of {max_errors}")
        self.rejected = rejected
        self.max_errors = max_errors


def outcome_counts(df: DataFrame) -> dict[str, int]:
    """Row count per outcome (``accepted`` or the reject reason); a tiny collect."""
    rows = (
        df.groupBy(F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome")).count().collect()
    )
    return {r["outcome"]: int(r["count"]) for r in rows}


def apply_reject_limit(
    df: DataFrame, max_errors: int | None = None
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Split validated rows; with a limit, count first and raise when it is exceeded.

    ``df`` should be materialised (checkpointed or written) so that the counts and
    both outputs come from the same rows.
    """
    counts = outcome_counts(df)
    rejected = sum(n for k, n in counts.items() if k != "accepted")
    if max_errors is not None and rejected > max_errors:
        raise RejectLimitExceeded(rejected, max_errors)
    accepted, rejects = split_outcomes(df)
    return accepted, rejects, counts
