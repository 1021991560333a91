"""The left join shared by all enrichments, with strategy selection and skew handling.

* A dimension is broadcast if its projected size, including child dimension columns and rows
  replicated across slices, is within the threshold. The fact is then not shuffled, so its hot
  keys cause no skew.
* Otherwise both sides are shuffled by join key and slot (a salt). Rows that cannot match (null key
  or out of scope) are salted across slots to avoid null-key skew. The slot also gives the
  dimension its own shuffle, without which adaptive execution would not split a hot key's
  partition.
* Co-bucketed tables use their stored slots, so neither side is shuffled. A hot key's rows are
  spread across all buckets, and its matches are attached in a separate join.
* A fact partitioned by ``lanes`` keeps its partitioning, and dimension rows are replicated to the
  lanes that can match them.
* With any strategy, keys with very many versions are joined per time slice (see ``slices``).
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

from tallystar.functions.names import quoted
from tallystar.operators.frames import fits_broadcast
from tallystar.operators.lanes import LANE, in_lanes
from tallystar.operators.slices import SLICE, TimeSlices
from tallystar.session import materialize

VALID_FROM = "_valid_from"
VALID_TO = "_valid_to"

UNMATCHED_SLOT_COUNT = 2**20
SLOT_COLUMN_PREFIX = "_slot_of_"
# Metadata key on a stored slot column: the hashes of the hot keys whose rows were salted.
HOT_KEYS = "hot_keys"

JoinKeys = Sequence[str] | Mapping[str, str]


def normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    """Return join keys as ``{dimension column: fact expression}``. Listed names map to themselves."""
    if isinstance(on, str):
        return {on: on}
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def join_eligibility_condition(on: JoinKeys, when: str | None) -> str:
    """Build a SQL predicate for fact rows that satisfy ``when`` and have no null join keys."""
    conditions = [f"({key}) IS NOT NULL" for key in normalize_join_keys(on).values()]
    return " AND ".join([*conditions, f"({when})"] if when else conditions)


def slot_column_name(on: JoinKeys) -> str:
    """Return the name of the slot column that bucketed tables store for these fact join keys."""
    return SLOT_COLUMN_PREFIX + "_".join(normalize_join_keys(on).values())


def are_co_bucketed(fact: DataFrame, dimension: DataFrame, on: JoinKeys) -> bool:
    """Return whether both sides have a stored slot column for these join keys."""
    slot_col = slot_column_name(on)
    schemas = (fact.schema, dimension.schema)
    return all(
        slot_col in schema.names and HOT_KEYS in schema[slot_col].metadata
        for schema in schemas
    )


def key_hash_expr(columns: Iterable[str]) -> str:
    """Build a SQL hash of the key columns that is independent of type width (INT vs. BIGINT)."""
    return f"xxhash64({', '.join(f'string({column})' for column in columns)})"


def key_hash_filter(columns: Iterable[str], hashes: Collection[int]) -> str:
    """Build a SQL predicate for rows whose ``key_hash_expr`` value is in ``hashes``."""
    hash_literals = ", ".join(f"{value}L" for value in sorted(hashes))
    return f"({key_hash_expr(columns)} IN ({hash_literals}))" if hashes else "false"


def attach_bucketed_matches(
    fact: DataFrame,
    rows: DataFrame,
    name: str,
    on: JoinKeys,
    fields: Sequence[str],
    *,
    most_rows: int,
    when: str | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Run ``attach_matches`` on co-bucketed tables (see ``are_co_bucketed``).

    A key that is hot on either side cannot be matched within a single bucket. Its ``rows`` are
    materialized, counted and joined separately, using a broadcast join if they are small enough.
    """
    attach = partial(
        attach_matches, on=on, fields=fields, when=when, spread_by=spread_by
    )
    keys = list(normalize_join_keys(on))
    slot_col = slot_column_name(on)
    hot_key_hashes = {
        key_hash
        for df in (fact, rows)
        for key_hash in df.schema[slot_col].metadata[HOT_KEYS]
    }
    non_hot_rows = rows.filter(f"NOT {key_hash_filter(keys, hot_key_hashes)}")
    joined = attach(fact, non_hot_rows, name, most_rows=most_rows, stored_slot=slot_col)
    if not hot_key_hashes:
        return joined
    required_cols = map(quoted, dict.fromkeys([*keys, *fields]))
    hot_rows = materialize(
        rows.filter(key_hash_filter(keys, hot_key_hashes)).select(*required_cols)
    )
    joined = attach(joined, hot_rows, "_of_hot_key", most_rows=hot_rows.count())
    return joined.withColumn(name, coalesce(quoted(name), "_of_hot_key")).drop(
        "_of_hot_key"
    )


def attach_matches(
    fact: DataFrame,
    rows: DataFrame,
    name: str,
    on: JoinKeys,
    fields: Sequence[str],
    *,
    most_rows: int,
    when: str | None = None,
    at: str | None = None,
    slices: TimeSlices | None = None,
    overlapping: bool = False,
    spread_by: str | None = None,
    stored_slot: str | None = None,
    lanes: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``rows`` and add their ``fields`` as one struct column, which is null if unmatched.

    With ``at``, a row matches only if ``[_valid_from, _valid_to)`` contains that timestamp, and
    ``overlapping`` indicates that multiple rows per key may match at once.
    ``most_rows`` is the estimated row count of ``rows``, which Spark cannot estimate for join
    output. Rows that cannot match are salted by ``at`` and the fact columns in ``spread_by``,
    unless both sides have a ``stored_slot``. For a fact partitioned by lane, ``lanes`` holds the
    keys and times that each lane needs from this join (see ``demand``).
    """
    if name in fact.columns:
        raise ValueError(
            f"the join {name} needs another name: the fact has such a column"
        )
    join_keys = normalize_join_keys(on)
    # Keys are declared from the broadest scope down to the ID. Sorting is faster with the ID first.
    temp_cols = {
        f"_key_{index}": column for index, column in enumerate(reversed(join_keys))
    }
    conditions = [
        f"({join_keys[column]}) = {alias}" for alias, column in temp_cols.items()
    ]
    if when:
        conditions.append(f"({when})")
    if at:
        temp_cols |= {"_from": VALID_FROM, "_to": VALID_TO}
        conditions.append(f"({at}) >= _from AND (({at}) < _to OR _to IS NULL)")

    struct_fields = ", ".join(map(quoted, fields)) or "true AS matched"
    projection = [f"{column} AS {alias}" for alias, column in temp_cols.items()]
    projection.append(f"struct({struct_fields}) AS {quoted(name)}")
    most_rows += slices.most_repeats(most_rows if overlapping else 1) if slices else 0
    use_broadcast = fits_broadcast(rows.selectExpr(*projection), most_rows)

    slot_expr = "0"
    is_eligible = join_eligibility_condition(join_keys, when)
    if slices:
        fact = slices.place(fact, join_keys.values(), at)
        rows = slices.cover(rows, join_keys, VALID_FROM, VALID_TO)
        slot_expr = SLICE
    if lanes is not None and not use_broadcast:
        right = rows.selectExpr(*projection, f"{slot_expr} AS _key_{len(join_keys)}")
        right = _replicate_to_lanes(
            right, lanes, len(join_keys) + 1, at
        ).withColumnRenamed(LANE, "_asker")
        conditions += [f"{slot_expr} = _key_{len(join_keys)}", f"{LANE} = _asker"]
        joined = fact.join(
            right.hint("shuffle_hash"), expr(" AND ".join(conditions)), "left"
        )
        return joined.drop(*temp_cols, f"_key_{len(join_keys)}", "_asker", SLICE)
    if stored_slot:
        projection.append(f"{stored_slot} AS _slot")
        conditions.append(f"{stored_slot} = _slot")
    elif slices or not use_broadcast:
        salt_cols = ", ".join(filter(None, (at, spread_by))) or "0"
        salt_expr = f"-1 - pmod(hash({salt_cols}), {UNMATCHED_SLOT_COUNT})"
        # The pmod term is always zero. A bare literal would be constant-folded out of the join key.
        projection.append(
            f"{slot_expr} + pmod(hash({', '.join(join_keys)}), 1) AS _slot"
        )
        conditions.append(f"IF({is_eligible}, {slot_expr}, {salt_expr}) = _slot")

    right = rows.selectExpr(*projection)
    condition = expr(" AND ".join(conditions))
    joined = fact.join(broadcast(right) if use_broadcast else right, condition, "left")
    return joined.drop(*temp_cols, "_slot", SLICE)


def attach_resolved(
    fact: DataFrame, resolved: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the lookup results for each lane's distinct ``keys`` back to a lane-partitioned fact."""
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    right = in_lanes(resolved).withColumnsRenamed(key_aliases | {LANE: "_asker"})
    conditions = [
        f"{LANE} = _asker",
        *(f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()),
    ]
    joined = fact.join(
        right.hint("shuffle_hash"), expr(" AND ".join(conditions)), "left"
    )
    return joined.drop(*key_aliases.values(), "_asker")


def _replicate_to_lanes(
    rows: DataFrame, lane_demand: DataFrame, num_keys: int, at: str | None
) -> DataFrame:
    """Replicate each row to every lane that needs its key at some time in its validity window."""
    conditions = [f"_asked_{index} = _key_{index}" for index in range(num_keys)]
    if at:
        conditions.append("_last >= _from AND (_first < _to OR _to IS NULL)")
    matched = lane_demand.join(rows.hint("merge"), expr(" AND ".join(conditions)))
    return in_lanes(matched.select(LANE, *map(quoted, rows.columns)))
