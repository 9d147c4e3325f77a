"""Schema-on-read flattening of nested JSON records held as VARIANT.

Discovery: the set of leaf paths is found with ``schema_of_variant_agg``, a
mergeable aggregate (partial per task, merged on the driver as ONE schema
string), over the values that are JSON objects. A path whose values mix
objects with scalars merges to VARIANT; another pass then discovers its
object children. Passes = 1 + nesting levels of such mixed paths.

Flattening: with the leaf list known, each record becomes one wide row by a
narrow projection of ``variant_get`` per leaf: no explode, no shuffle, no
per-row Python. A path joined by ``_`` names its column; an empty object
yields nothing; arrays become JSON array text; scalars become their JSON text.

Two paths can give one name (``a_b`` and ``a.b``). A record holding both is a
*collision* and is rejected with a reason rather than silently losing one.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfeed.functions.jsontext import is_variant_object, variant_leaf_text, variant_type
from keyfeed.operators.feed import SYNC_COLUMNS
from keyfeed.operators.pages import PAGE_COLUMNS, elements, parsed_elements
from keyfeed.workspace import checkpointed

SEP = "_"
KEY = "recall_number"


@dataclass(frozen=True)
class Leaf:
    path: tuple[str, ...]
    kind: str  # "scalar", "array" or "mixed"

    def name(self, sep: str = SEP) -> str:
        return sep.join(self.path)

    @property
    def dotted(self) -> str:
        return ".".join(self.path)


def _segment(key: str) -> str:
    if "'" not in key:
        return f"['{key}']"
    if '"' not in key:
        return f'["{key}"]'
    raise ValueError(f"field name holds both quote characters: {key!r}")


def addressable(path: tuple[str, ...]) -> bool:
    """Whether Spark's path syntax can name this path: no field name may hold both quote characters."""
    return not any("'" in key and '"' in key for key in path)


def path_expr(path: tuple[str, ...]) -> str:
    return "$" + "".join(_segment(k) for k in path)


def get(v: Column, path: tuple[str, ...]) -> Column:
    """The value at ``path`` as VARIANT; SQL NULL when absent, a VARIANT null for JSON null."""
    return F.variant_get(v, path_expr(path), "variant")


def _objects_only(v: Column) -> Column:
    return F.when(is_variant_object(v), v)


def _to_struct(schema_text: str | None) -> T.StructType | None:
    """Turn a variant schema string (``OBJECT<a: STRING, ...>``) into a StructType."""
    if not schema_text or not schema_text.startswith("OBJECT"):
        return None
    # Rename OBJECT to STRUCT outside backquoted field names.
    parts = schema_text.split("`")
    for i in range(0, len(parts), 2):
        parts[i] = parts[i].replace("OBJECT<", "STRUCT<")
    dt = T.DataType.fromDDL("`".join(parts)) if hasattr(T.DataType, "fromDDL") else None
    if isinstance(dt, T.StructType):
        return dt
    return None


def _walk(
    dt: T.StructType,
    prefix: tuple[str, ...],
    leaves: list[Leaf],
    mixed: list[tuple[str, ...]],
    objects: list[tuple[str, ...]],
) -> None:
    for f in dt.fields:
        p = prefix + (f.name,)
        t = f.dataType
        if isinstance(t, T.StructType):
            objects.append(p)
            _walk(t, p, leaves, mixed, objects)
        elif isinstance(t, T.ArrayType):
            leaves.append(Leaf(p, "array"))
        elif isinstance(t, T.VariantType):
            leaves.append(Leaf(p, "mixed"))
            mixed.append(p)
        else:
            leaves.append(Leaf(p, "scalar"))


def discover_leaves(df: DataFrame, v: str = "element") -> list[Leaf]:
    """All leaf paths of the JSON objects in column ``v`` (a VARIANT)."""
    root = F.col(v)
    text = df.agg(F.schema_of_variant_agg(_objects_only(root)).alias("s")).first()["s"]
    leaves: list[Leaf] = []
    mixed: list[tuple[str, ...]] = []
    objects: list[tuple[str, ...]] = []
    st = _to_struct(text)
    if st is not None:
        _walk(st, (), leaves, mixed, objects)
    while mixed or objects:
        # Values behind names that no path can name are out of reach; their records are rejected later.
        leaves += [Leaf(p, "scalar") for p in (*mixed, *objects) if not addressable(p)]
        mixed, objects = ([p for p in found if addressable(p)] for found in (mixed, objects))
        if not mixed and not objects:
            break
        exprs = [F.schema_of_variant_agg(_objects_only(get(root, p))).alias(f"m{i}") for i, p in enumerate(mixed)]
        exprs += [F.max(F.is_variant_null(get(root, p))).alias(f"o{i}") for i, p in enumerate(objects)]
        row = df.agg(*exprs).first()
        # What is an object in some records and null in others is a name of its own in the latter.
        leaves += [Leaf(p, "mixed") for i, p in enumerate(objects) if row[f"o{i}"]]
        pending, mixed, objects = mixed, [], []
        for i, p in enumerate(pending):
            sub = _to_struct(row[f"m{i}"])
            if sub is not None:
                _walk(sub, p, leaves, mixed, objects)
    return leaves


def group_by_name(leaves: list[Leaf], sep: str = SEP) -> dict[str, list[Leaf]]:
    groups: dict[str, list[Leaf]] = defaultdict(list)
    for leaf in leaves:
        groups[leaf.name(sep)].append(leaf)
    return dict(groups)


def column_names(names: list[str]) -> dict[str, str]:
    """A column name for each flattened name, in the order given.

    Spark doesn't tell columns apart by case. The first spelling of a name keeps
    it; each further one gets the next free number behind it, from ``_2`` on.
    """
    taken = {name.lower() for name in names}
    first: set[str] = set()
    columns = {}
    for name in names:
        column, number = name, 1
        while number == 1 and column.lower() in first or number > 1 and column.lower() in taken:
            number += 1
            column = f"{name}_{number}"
        columns[name] = column
        first.add(name.lower())
        taken.add(column.lower())
    return columns


def present(v: Column, leaf: Leaf) -> Column:
    """True when the record produces this leaf: the value exists (JSON null included) and is not an object."""
    x = get(v, leaf.path)
    if leaf.kind == "mixed":
        return x.isNotNull() & ~is_variant_object(x)
    return x.isNotNull()


def collision_paths(v: Column, groups: dict[str, list[Leaf]]) -> Column:
    """Array of (name, paths) for names that this record fills from two or more paths."""
    entries = []
    for name, leaves in groups.items():
        if len(leaves) < 2:
            continue
        hits = F.filter(
            F.array(*[F.when(present(v, l), F.lit(l.dotted)) for l in leaves]), lambda x: x.isNotNull()
        )
        entries.append(F.when(F.size(hits) >= 2, F.struct(F.lit(name).alias("column_name"), F.array_sort(hits).alias("paths"))))
    if not entries:
        return F.array().cast("array<struct<column_name:string,paths:array<string>>>")
    return F.filter(F.array(*entries), lambda x: x.isNotNull())


def _key_type(v: Column) -> Column:
    return variant_type(F.variant_get(v, "$.recall_number", "variant"))


def keyed_objects(els: DataFrame, v: str = "element") -> DataFrame:
    e = F.col(v)
    key_t = _key_type(e)
    key_text = F.try_variant_get(e, "$.recall_number", "string")
    return els.where(is_variant_object(e) & (key_t == "STRING") & (key_text != ""))


#: A field name with both quote characters, in the text of a VARIANT's schema.
_BAD_NAME = "`[^`]*('[^`]*\"|\"[^`]*')[^`]*`"


def classify_elements(els: DataFrame, groups: dict[str, list[Leaf]], v: str = "element", bad_names: bool = False) -> DataFrame:
    """Add ``reason`` (NULL when accepted) and ``recall_number`` (when sent as a string) to each element.

    ``bad_names`` tells that some records have fields that no path can name.
    """
    e = F.col(v)
    key_t = _key_type(e)
    key_text = F.try_variant_get(e, "$.recall_number", "string")
    reason = (
        F.when(~is_variant_object(e), "not_object")
        .when(F.coalesce(key_t, F.lit("")) != "STRING", "missing_key")
        .when(key_text == "", "missing_key")
        .when(variant_type(e).rlike(_BAD_NAME) if bad_names else F.lit(False), "bad_name")
        .when(F.size(collision_paths(e, groups)) > 0, "name_collision")
    )
    return els.withColumn("reason", reason).withColumn(KEY, F.when(key_t == "STRING", key_text))


def split_elements(parsed: DataFrame) -> tuple[DataFrame, DataFrame, list[Leaf]]:
    """Classify ``parsed_elements`` rows: (accepted elements, rejects, leaves of the accepted elements).

    Rejects hold one row per rejected element and one per page with status 200
    whose body is not a JSON object with a ``results`` array (reason ``bad_body``).
    """
    found = parsed.where("position IS NOT NULL").drop("good")
    every = discover_leaves(keyed_objects(found))
    leaves = [leaf for leaf in every if addressable(leaf.path)]
    groups = group_by_name(leaves)
    classified = classify_elements(found, groups, bad_names=len(leaves) < len(every))
    accepted = classified.where(F.col("reason").isNull()).drop("reason")
    if any(len(same) > 1 for same in groups.values()):
        # Some paths may occur only in records that were rejected for a collision.
        seen = accepted.agg(*[F.max(present(F.col("element"), leaf)).alias(f"l{i}") for i, leaf in enumerate(leaves)]).first()
        leaves = [leaf for i, leaf in enumerate(leaves) if seen[f"l{i}"]]
    columns = ["page_id", "run_id", "position", KEY, "reason"]
    rejected = classified.where(F.col("reason").isNotNull()).select(*columns)
    bad = parsed.where("NOT good").select(
        "page_id", "run_id", "position", F.lit(None).cast("string").alias(KEY), F.lit("bad_body").alias("reason")
    )
    return accepted, rejected.unionByName(bad), leaves


def split_records(pages: DataFrame) -> tuple[DataFrame, DataFrame, list[Leaf]]:
    """``split_elements`` of landed pages.

    The parsed elements are checkpointed to the session's checkpoint folder, so
    page bodies are parsed once although discovery, classification and
    flattening each read the elements.
    """
    return split_elements(checkpointed(parsed_elements(pages)))


def ordered_names(groups: dict[str, list[Leaf]], preferred: list[str] | None = None) -> list[str]:
    """Names in ``preferred`` order first (those present), then the rest ascending."""
    preferred = preferred or []
    first = [n for n in preferred if n in groups]
    rest = sorted(n for n in groups if n not in set(first))
    return first + rest


def flatten(
    accepted: DataFrame,
    keep: list[str],
    preferred: list[str] | None = None,
    v: str = "element",
    leaves: list[Leaf] | None = None,
    declared: tuple[str, ...] = (),
) -> DataFrame:
    """One row per record: ``keep`` columns, then one string column per flattened name.

    ``declared`` names are always columns (NULL where no record holds them), so
    a declared target schema does not depend on which records a batch has.
    """
    if leaves is None:
        leaves = discover_leaves(accepted, v)
    groups = group_by_name(leaves)
    e = F.col(v)
    cols = []
    names = column_names(ordered_names({**{d: [] for d in declared}, **groups}, preferred))
    for name, column in names.items():
        texts = [variant_leaf_text(get(e, l.path), l.kind) for l in groups.get(name, [])]
        if not texts:
            value = F.lit(None).cast("string")
        else:
            value = texts[0] if len(texts) == 1 else F.coalesce(*texts)
        cols.append(value.alias(column))
    return accepted.select(*[F.col(c) for c in keep], *cols)


def flatten_pages(
    pages: DataFrame,
    preferred: list[str] | None = None,
    keep: list[str] | None = None,
    declared: tuple[str, ...] = (),
) -> DataFrame:
    accepted, _, leaves = split_records(pages)
    return flatten(accepted, keep or ["page_id", "position"], preferred, leaves=leaves, declared=declared)


def name_collisions(pages: DataFrame) -> DataFrame:
    """(page, position, name) for keyed object records that fill one name from two or more paths."""
    objs = keyed_objects(checkpointed(elements(pages)))
    groups = group_by_name([leaf for leaf in discover_leaves(objs) if addressable(leaf.path)])
    hits = objs.select(
        "page_id",
        "position",
        F.try_variant_get("element", "$.recall_number", "string").alias(KEY),
        F.explode(collision_paths(F.col("element"), groups)).alias("c"),
    )
    return hits.select("page_id", "position", F.col("c.column_name").alias("column_name"), KEY, F.col("c.paths").alias("paths"))


def present_names(v: Column, groups: dict[str, list[Leaf]]) -> Column:
    flags = []
    for name, leaves in groups.items():
        any_present = present(v, leaves[0])
        for leaf in leaves[1:]:
            any_present = any_present | present(v, leaf)
        flags.append(F.when(any_present, F.lit(name)))
    if not flags:
        return F.array().cast("array<string>")
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def schema_drift(pages: DataFrame, table_columns: list[str]) -> DataFrame:
    """Per flattened name: first sighting (time and run), runs and records holding it, and whether the table has it."""
    accepted, _, leaves = split_records(pages)
    groups = group_by_name(leaves)
    names = accepted.select("run_id", "fetched_at", F.explode(present_names(F.col("element"), groups)).alias("column_name"))
    agg = names.groupBy("column_name").agg(
        F.min(F.struct("fetched_at", "run_id")).alias("__first"),
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("records"),
    )
    in_table = F.col("column_name").isin(*table_columns) if table_columns else F.lit(False)
    return agg.select(
        "column_name",
        F.col("__first.fetched_at").alias("first_seen_at"),
        F.col("__first.run_id").alias("first_run_id"),
        "runs",
        "records",
        in_table.alias("in_table"),
    )


def widened_schema(spark, table: DataFrame, pages: DataFrame) -> DataFrame:
    """The table's columns with their types, then every new flattened name (as string), ascending."""
    _, _, leaves = split_records(pages)
    stored = {c: [] for c in table.columns if c not in SYNC_COLUMNS}
    names = column_names(ordered_names({**stored, **group_by_name(leaves)}, table.columns))
    rows = [(f.name, f.dataType.simpleString()) for f in table.schema.fields]
    have = {f.name for f in table.schema.fields}
    rows += [(n, "string") for n in sorted(n for n in names.values() if n not in have)]
    return spark.createDataFrame(
        [(i + 1, n, t) for i, (n, t) in enumerate(rows)], "position int, column_name string, data_type string"
    )


__all__ = [
    "Leaf",
    "PAGE_COLUMNS",
    "classify_elements",
    "discover_leaves",
    "flatten",
    "flatten_pages",
    "group_by_name",
    "name_collisions",
    "schema_drift",
    "split_records",
    "widened_schema",
]
