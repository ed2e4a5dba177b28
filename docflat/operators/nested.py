"""Projection and unnesting of nested records.

Every operator here returns a plain DataFrame built from ``select``,
``getField`` and the ``explode`` family, so Catalyst collapses the
projections, prunes unused nested fields and keeps the work inside one
whole-stage-codegen span with no exchange.  Paths are tuples of segments
(or dotted strings) resolved with ``getField``, so keys holding dots or
spaces stay reachable.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

Path = str | Sequence[str]


def split_path(path: Path) -> tuple[str, ...]:
    return tuple(path.split(".")) if isinstance(path, str) else tuple(path)


def field(base: Column | str, path: Path) -> Column:
    """The nested field at ``path`` under ``base`` (a column or column name)."""
    parts = split_path(path)
    if isinstance(base, str):
        c, rest = F.col(f"`{base}`"), parts
    else:
        c, rest = base, parts
    for part in rest:
        c = c.getField(part)
    return c


def at(df: DataFrame, path: Path) -> Column:
    """Column for a path whose first segment is a top-level column of ``df``."""
    parts = split_path(path)
    return field(parts[0], parts[1:])


def project(df: DataFrame, paths: Sequence[Path] | Mapping[str, Path], keep: Sequence[str] = ()) -> DataFrame:
    """Select nested fields by path.

    A list names each column by its path's last segment; a mapping gives
    ``{output_name: path}``, used to rename leaves whose names clash
    (e.g. ``{"reviewCase_bin": "data.reviewCase.bin"}``).  ``keep`` lists
    top-level columns carried in front unchanged.
    """
    if isinstance(paths, Mapping):
        cols = [at(df, p).alias(name) for name, p in paths.items()]
    else:
        cols = [at(df, p).alias(split_path(p)[-1]) for p in paths]
    return df.select(*[F.col(k) for k in keep], *cols)


def flatten_struct(df: DataFrame, path: Path, prefix: str | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Widen the record at ``path`` into ``<prefix>_<leaf>`` columns; row count unchanged.

    A null record gives nulls in every widened column.  ``keep`` defaults to
    all top-level columns except the widened one's root.
    """
    parts = split_path(path)
    dtype = df.schema[parts[0]].dataType
    for part in parts[1:]:
        dtype = dtype[part].dataType
    if not isinstance(dtype, StructType):
        raise TypeError(f"{'.'.join(parts)} is not a record")
    prefix = parts[-1] if prefix is None else prefix
    if keep is None:
        keep = [c for c in df.columns if c != parts[0]]
    return df.select(*[F.col(k) for k in keep],
                     *[at(df, parts + (f.name,)).alias(f"{prefix}_{f.name}") for f in dtype.fields])


def unnest(df: DataFrame, path: Path, keep: Sequence[str] = (), alias: str = "element",
           outer: bool = False, position: str | None = None) -> DataFrame:
    """One row per element of the array at ``path``.

    ``keep`` lists columns repeated on every element row (none by default).
    Inner by default: a null or empty array gives no row, a null element
    gives a row.  ``outer`` keeps childless parents as one row with a null
    element.  ``position`` names a 0-based element-position column.
    """
    arr = at(df, path)
    carried = [F.col(k) for k in keep]
    if position:
        gen = F.posexplode_outer(arr) if outer else F.posexplode(arr)
        return df.select(*carried, gen.alias(position, alias))
    gen = F.explode_outer(arr) if outer else F.explode(arr)
    return df.select(*carried, gen.alias(alias))


def unnest_chain(df: DataFrame, steps: Sequence[tuple[str, Path]], keep: Sequence[str] = (),
                 outer: bool = False) -> DataFrame:
    """Unnest a chain of arrays: ``[(alias, path), ...]`` where each path may start at an earlier alias.

    The result carries ``keep`` plus one struct column per alias.  Two steps
    rooted at the same parent give their cross product, not a pairing.
    """
    cur = df
    carried = list(keep)
    for alias, path in steps:
        cur = unnest(cur, path, keep=carried, alias=alias, outer=outer)
        carried.append(alias)
    return cur


# ---------------------------------------------------------------------------
# Schema-driven flattening


def _resolve(schema: StructType, parts: tuple[str, ...]) -> DataType:
    dtype: DataType = schema
    for part in parts:
        if isinstance(dtype, ArrayType):
            dtype = dtype.elementType
        dtype = dtype[part].dataType
    return dtype


def _leaves(dtype: StructType, path: tuple[str, ...], stop: set[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Leaf paths under a record: records widen, arrays and scalars are leaves."""
    out = []
    for f in dtype.fields:
        p = path + (f.name,)
        if isinstance(f.dataType, StructType) and p not in stop:
            out.extend(_leaves(f.dataType, p, stop))
        else:
            out.append(p)
    return out


def unique_names(paths: Sequence[tuple[str, ...]]) -> list[str]:
    """Column names for leaf paths, unique ignoring case.

    Start from the leaf name; while names clash ignoring case, prefix every
    clashing name with its next ancestor and ``_``; if full paths still
    clash, add a numeric suffix in order.
    """
    depth = [1] * len(paths)

    def name(i: int) -> str:
        return "_".join(paths[i][-depth[i]:])

    while True:
        groups: dict[str, list[int]] = {}
        for i in range(len(paths)):
            groups.setdefault(name(i).lower(), []).append(i)
        grew = False
        for members in groups.values():
            if len(members) > 1:
                for i in members:
                    if depth[i] < len(paths[i]):
                        depth[i] += 1
                        grew = True
        if not grew:
            break
    names = [name(i) for i in range(len(paths))]
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = n.lower()
        if k in seen:
            seen[k] += 1
            n = f"{n}_{seen[k]}"
        else:
            seen[k] = 0
        out.append(n)
    return out


def flatten(df: DataFrame, explode: Sequence[str] = (), outer: bool = False,
            columns: Mapping[str, str] | None = None, other_arrays: str = "keep") -> DataFrame:
    """Flatten documents to one wide table, deriving names from the schema.

    ``explode`` lists dotted array paths to unnest, outermost first; a path
    may run through an earlier exploded array (``data.risks``,
    ``data.kyc.individuals.exceptions``).  Records widen at any depth; arrays
    not listed stay array values (``other_arrays="keep"``) or become JSON
    text (``"json"``).  Column names are unique ignoring case (see
    :func:`unique_names`); pass ``columns`` as ``{name: dotted_path}`` to pin
    names for stable exports.  Arrays are never all exploded by default:
    sibling arrays multiply and one empty sibling empties the product.
    """
    schema = df.schema
    exploded = [split_path(p) for p in explode]
    # Each exploded array becomes a struct column named after its index.
    cur = df
    alias_of: dict[tuple[str, ...], str] = {}

    def locate(parts: tuple[str, ...]) -> Column:
        # Longest exploded prefix decides where the path now lives.
        for k in range(len(parts), 0, -1):
            if parts[:k] in alias_of:
                return field(alias_of[parts[:k]], parts[k:])
        return field(parts[0], parts[1:])

    for i, parts in enumerate(exploded):
        alias = f"__e{i}"
        arr = locate(parts)
        gen = F.explode_outer(arr) if outer else F.explode(arr)
        cur = cur.select("*", gen.alias(alias))
        alias_of[parts] = alias

    stop = set(exploded)

    def leaves_of(dtype: DataType, path: tuple[str, ...]) -> list[tuple[str, ...]]:
        if isinstance(dtype, StructType):
            return _leaves(dtype, path, stop)
        return [path]

    leaf_paths: list[tuple[str, ...]] = []
    for f in schema.fields:
        leaf_paths.extend(leaves_of(f.dataType, (f.name,)))
    # Exploded arrays contribute their element's leaves in place of the array.
    expanded: list[tuple[str, ...]] = []

    def expand(p: tuple[str, ...]) -> None:
        if p in stop:
            elem = _resolve(schema, p)
            elem = elem.elementType if isinstance(elem, ArrayType) else elem
            if isinstance(elem, StructType):
                for q in _leaves(elem, p, stop):
                    expand(q)
            else:
                expanded.append(p + ("",))
        else:
            expanded.append(p)

    for p in leaf_paths:
        expand(p)

    def column_for(p: tuple[str, ...]) -> Column:
        if p[-1] == "":
            return F.col(alias_of[p[:-1]])
        c = locate(p)
        dtype = _resolve(schema, p)
        if other_arrays == "json" and isinstance(dtype, (ArrayType, MapType, StructType)):
            return F.to_json(c)
        return c

    clean = [tuple(x for x in p if x != "") for p in expanded]
    if columns is not None:
        return cur.select(*[locate(split_path(path)).alias(name) for name, path in columns.items()])
    names = unique_names(clean)
    return cur.select(*[column_for(p).alias(n) for p, n in zip(expanded, names)])


def flatten_all(df: DataFrame, row_of: str = "row_of") -> DataFrame:
    """Flatten records of any depth to one wide table, unnesting every array of records the schema has.

    Each record without child records gives one row, with the fields of the records around it repeated.  Elements
    of sibling arrays stand in rows of their own, so siblings neither multiply nor empty each other.  ``row_of`` names the array
    that a row's innermost element comes from (null: the row itself has no children).  Arrays of other values become JSON text.
    Column names are unique ignoring case (see :func:`unique_names`).

    All arrays of one nesting level are unnested together, as one array whose elements fill one of
    several slots.  So there are as many unnesting steps as levels, however many arrays, and no shuffle.
    """
    found: list[tuple[tuple[str, ...], Column, DataType]] = []

    def below(record: StructType, column: Column | None, path: tuple[str, ...]) -> list:
        """Note a record's own fields; return its arrays of records."""
        arrays = []
        for f in record.fields:
            value, at, dtype = column[f.name] if column is not None else F.col(f"`{f.name}`"), (*path, f.name), f.dataType
            if isinstance(dtype, StructType):
                arrays += below(dtype, value, at)
            elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
                arrays.append((at, value, dtype.elementType))
            else:
                found.append((at, value, dtype))
        return arrays

    arrays, level, names = below(df.schema, None, ()), 0, []
    while arrays:
        types = [dtype for _, _, dtype in arrays]

        def into_slot(i: int) -> Callable[[Column], Column]:
            of = F.lit(".".join(arrays[i][0])).alias("of")
            return lambda e: F.struct(of, *((e if i == k else F.lit(None).cast(t)).alias(f"r{k}") for k, t in enumerate(types)))

        together = F.concat(*(F.coalesce(F.transform(value, into_slot(i)), F.array()) for i, (_, value, _) in enumerate(arrays)))
        name = f"_level{level}"
        df = df.select("*", F.explode_outer(together).alias(name))
        names.insert(0, F.col(name)["of"])
        arrays = [inner for k, (path, _, dtype) in enumerate(arrays) for inner in below(dtype, F.col(name)[f"r{k}"], path)]
        level += 1
    columns = [(F.to_json(value) if isinstance(dtype, (ArrayType, MapType)) else value).alias(name)
               for name, (_, value, dtype) in zip(unique_names([(row_of,), *(path for path, _, _ in found)])[1:], found)]
    return df.select((F.coalesce(*names) if names else F.lit(None).cast("string")).alias(row_of), *columns)
