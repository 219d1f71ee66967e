"""Load checks: rule violations, repeated rows and dangling references.

All checks aggregate first: rows are grouped into distinct rows with their
multiplicity (map-side combined, so a row delivered a million times costs one
group), and ids are grouped before they are matched, so a very frequent id is
looked up once.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlytics.catalog import CATALOG_TABLES, KEYS, Catalog
from screenlytics.functions.columns import list_elements
from screenlytics.plans.sql_prelude import CLEAN_VIEWS
from screenlytics.session import in_parallel
from screenlytics.sources.sinks import write_table

_N = "__copies"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def value_rules(table: str) -> dict[str, Column]:
    """Row-level rules of a table, as predicates that are true on a violation."""
    c = F.col
    rules: dict[str, Column] = {}
    if table == "ratings":
        rules["rating_out_of_range"] = (c("averageRating") < 1.0) | (c("averageRating") > 10.0)
        rules["negative_votes"] = c("numVotes") < 0
    if table == "titles":
        rules["adult_flag_invalid"] = ~F.coalesce(c("isAdult").isin(0, 1), F.lit(False))
        rules["end_before_start"] = c("endYear") < c("startYear")
        rules["negative_runtime"] = c("runtimeMinutes") < 0
    if table == "people":
        rules["death_before_birth"] = c("deathYear") < c("birthYear")
    return {name: F.coalesce(rule, F.lit(False)) for name, rule in rules.items()}


def _distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies (nulls equal to nulls)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_N))


def table_violations(df: DataFrame, table: str, groups: DataFrame | None = None) -> DataFrame:
    """(table_name, rule, violations) for every rule that applies to the table.

    ``groups`` may pass the table's distinct rows with their copies, when the
    caller has them already.
    """
    keys = KEYS[table]
    groups = _distinct_rows(df) if groups is None else groups
    key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys[:1]])
    all_keys = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    n = F.col(_N)
    rules = value_rules(table)
    stats = groups.agg(
        F.sum(n).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(key_null, n)), F.lit(0)).alias("null_key"),
        F.coalesce(F.sum(F.when(all_keys, n)), F.lit(0)).alias("keyed_rows"),
        F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"),
        *[F.coalesce(F.sum(F.when(rule, n)), F.lit(0)).alias(name) for name, rule in rules.items()],
    )
    counts = {
        "null_key": F.col("null_key"),
        "repeated_key": F.col("keyed_rows") - F.col("distinct_keys"),
        "repeated_row": F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows"),
        **{name: F.col(name) for name in rules},
    }
    structs = [F.struct(F.lit(r).alias("rule"), v.cast("long").alias("violations")) for r, v in counts.items()]
    return stats.select(F.lit(table).alias("table_name"), F.inline(F.array(*structs)))


def catalog_quality_audit(cat: Catalog, tables=CATALOG_TABLES) -> DataFrame:
    """Rule violations per table and rule, zero counts included."""
    return _union([table_violations(cat[t], t) for t in tables if t in cat])


def repeated_keys(groups: DataFrame, table: str) -> DataFrame:
    """The keys that more than one distinct row of a table has."""
    keys = KEYS[table]
    known = groups.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    return known.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1").select(*keys)


def quarantine_table(df: DataFrame, table: str, groups: DataFrame | None = None, repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a table into clean rows and quarantined rows tagged with their rule.

    A row with a null key column or a value outside its rules is quarantined
    under the first rule it fails. Of the valid rows that share a key, the
    smallest is clean and the others go to 'repeated_key'. A row delivered more
    than once is judged once; its further deliveries are one row of
    'repeated_row'. The column ``copies`` says how many deliveries a quarantined
    row stands for, so clean rows plus copies are all the rows delivered.

    Only rows whose key repeats are brought together; all others stay where they
    are if the ``repeated`` keys are few. The caller may pass these, and the
    distinct rows as ``groups``.
    """
    keys = list(KEYS[table])
    cols = df.columns
    groups = _distinct_rows(df) if groups is None else groups
    one = F.lit(1).cast("long").alias("copies")
    rule = F.when(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]), F.lit("null_key"))
    for name, predicate in value_rules(table).items():
        rule = rule.when(predicate, F.lit(name))
    judged = groups.select(*cols, _N, rule.alias("rule"))
    failed = judged.where(F.col("rule").isNotNull()).select(*cols, "rule", one)
    valid = judged.where(F.col("rule").isNull()).select(*cols)

    repeated = repeated_keys(groups, table) if repeated is None else repeated
    row = F.struct(*[F.col(c) for c in cols if c not in keys])
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(row))
    rivals = valid.join(repeated, keys, "left_semi").select(*cols, place.alias("__place"))
    clean = valid.join(repeated, keys, "left_anti").unionByName(rivals.where("__place = 1").select(*cols))
    repeated_key = rivals.where("__place > 1").select(*cols, F.lit("repeated_key").alias("rule"), one)
    repeated_row = groups.where(F.col(_N) > 1).select(*cols, F.lit("repeated_row").alias("rule"), (F.col(_N) - 1).cast("long").alias("copies"))
    quarantined = failed.unionByName(repeated_key).unionByName(repeated_row)
    return clean, quarantined.select(F.lit(table).alias("table_name"), *cols, "rule", "copies")


def write_quarantined_catalog(cat: Catalog, out_dir: str, tables=CATALOG_TABLES) -> DataFrame:
    """Write clean rows to ``out_dir/clean/<table>`` and rejects to ``out_dir/quarantine/<table>``.

    Returns the audit counts. Each table folder is replaced as a whole. A
    table's distinct rows and its repeated keys are computed once and kept for
    its two writes and its counts; the counts (a few rows per table) are kept as
    a small table.
    """
    present = [t for t in tables if t in cat]
    spark = cat[present[0]].sparkSession

    def one(t: str) -> list[tuple]:
        groups = _distinct_rows(cat[t]).persist(StorageLevel.MEMORY_AND_DISK)
        repeated = repeated_keys(groups, t).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            repeated.count()  # once they are kept, their size is known to the joins below
            clean, rejected = quarantine_table(cat[t], t, groups, repeated)
            write_table(clean, f"{out_dir}/clean/{t}")
            write_table(rejected, f"{out_dir}/quarantine/{t}")
            return [tuple(r) for r in table_violations(cat[t], t, groups).collect()]
        finally:
            repeated.unpersist()
            groups.unpersist()

    counts = [row for rows in in_parallel(one, present) for row in rows]
    return spark.createDataFrame(counts, "table_name string, rule string, violations bigint")


def dedupe_repeated_rows(cat: Catalog, tables=CATALOG_TABLES) -> DataFrame:
    """Rows in, distinct rows out, and rows removed, per table."""
    frames = []
    for t in tables:
        if t not in cat:
            continue
        stats = _distinct_rows(cat[t]).agg(
            F.coalesce(F.sum(_N), F.lit(0)).cast("long").alias("rows_in"),
            F.count(F.lit(1)).alias("rows_out"),
        )
        frames.append(
            stats.select(
                F.lit(t).alias("table_name"), "rows_in", "rows_out",
                (F.col("rows_in") - F.col("rows_out")).alias("removed"),
            )
        )
    return _union(frames)


def write_deduplicated_catalog(cat: Catalog, out_dir: str, tables=CATALOG_TABLES) -> DataFrame:
    """Write each table without repeated rows to ``out_dir/<table>``; return the counts."""
    present = [t for t in tables if t in cat]
    in_parallel(lambda t: write_table(cat[t].dropDuplicates(), f"{out_dir}/{t}"), present)
    return dedupe_repeated_rows(cat, tables)


# Every reference between tables: (name, table, column, is a list, target table, target column).
REFERENCES = (
    ("ratings.tconst", "ratings", "tconst", False, "titles", "tconst"),
    ("akas.titleId", "akas", "titleId", False, "titles", "tconst"),
    ("crew.tconst", "crew", "tconst", False, "titles", "tconst"),
    ("principals.tconst", "principals", "tconst", False, "titles", "tconst"),
    ("episodes.tconst", "episodes", "tconst", False, "titles", "tconst"),
    ("episodes.parentTconst", "episodes", "parentTconst", False, "titles", "tconst"),
    ("people.knownForTitles", "people", "knownForTitles", True, "titles", "tconst"),
    ("principals.nconst", "principals", "nconst", False, "people", "nconst"),
    ("crew.directors", "crew", "directors", True, "people", "nconst"),
    ("crew.writers", "crew", "writers", True, "people", "nconst"),
)


def reference_integrity(ids: DataFrame, targets: DataFrame, name: str) -> DataFrame:
    """Counts of ids (column ``id``) and of those missing from ``targets`` (column ``id``)."""
    per_id = ids.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("__n"))
    known = targets.where(F.col("id").isNotNull()).select("id").distinct().withColumn("__known", F.lit(True))
    matched = per_id.join(known, "id", "left")
    missing = F.col("__known").isNull()
    return matched.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("references"),
        F.coalesce(F.sum(F.when(missing, F.col("__n"))), F.lit(0)).cast("long").alias("dangling"),
        F.count(F.when(missing, F.lit(1))).alias("distinct_dangling"),
    ).select(F.lit(name).alias("reference"), "references", "dangling", "distinct_dangling")


def dangling_reference_audit(cat: Catalog) -> DataFrame:
    """For every reference between tables, how many ids point to missing rows."""
    frames = []
    for name, table, column, is_list, target, target_col in REFERENCES:
        if table not in cat or target not in cat:
            continue
        src = cat[table]
        ids = (
            src.select(F.explode(list_elements(column)).alias("id"))
            if is_list
            else src.select(F.col(column).alias("id"))
        )
        frames.append(reference_integrity(ids, cat[target].select(F.col(target_col).alias("id")), name))
    return _union(frames)


def _audit_sql(table: str, view: str, keys: list[str], rules: dict[str, str]) -> str:
    first = keys[0]
    key_list = ", ".join(keys)
    key_notnull = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    parts = [
        f"SELECT '{table}' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE {first} IS NULL) AS violations FROM {view}",
        f"SELECT '{table}', 'repeated_key', count(*) FILTER (WHERE {key_notnull}) - "
        f"(SELECT count(*) FROM (SELECT DISTINCT {key_list} FROM {view} WHERE {key_notnull})) FROM {view}",
        f"SELECT '{table}', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {view})) FROM {view}",
    ]
    parts += [f"SELECT '{table}', '{name}', count(*) FILTER (WHERE {cond}) FROM {view}" for name, cond in rules.items()]
    return "\nUNION ALL ".join(parts)


def _catalog_quality_audit_sql() -> str:
    body = "\nUNION ALL ".join(
        [
            _audit_sql("titles", "t", ["tconst"], {
                "adult_flag_invalid": "isAdult IS NULL OR isAdult NOT IN (0, 1)",
                "end_before_start": "endYear < startYear",
                "negative_runtime": "runtimeMinutes < 0",
            }),
            _audit_sql("ratings", "rr", ["tconst"], {
                "rating_out_of_range": "averageRating < 1.0 OR averageRating > 10.0",
                "negative_votes": "numVotes < 0",
            }),
            _audit_sql("akas", "a", ["titleId", "ordering"], {}),
            _audit_sql("crew", "c", ["tconst"], {}),
            _audit_sql("principals", "p", ["tconst", "ordering"], {}),
            _audit_sql("people", "n", ["nconst"], {"death_before_birth": "deathYear < birthYear"}),
            _audit_sql("episodes", "e", ["tconst"], {}),
        ]
    )
    raw_ratings = r", rr AS (SELECT NULLIF(tconst, '\N') AS tconst, averageRating, numVotes FROM ratings)"
    return CLEAN_VIEWS + raw_ratings + "\nSELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (\n" + body + "\n)"


CATALOG_QUALITY_AUDIT_SQL = _catalog_quality_audit_sql()


def _dedupe_sql() -> str:
    views = {"titles": "t", "ratings": "rr", "akas": "a", "crew": "c", "principals": "p", "people": "n", "episodes": "e"}
    body = "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {v}) AS rows_in, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {v})) AS rows_out"
        for name, v in views.items()
    )
    raw_ratings = r", rr AS (SELECT NULLIF(tconst, '\N') AS tconst, averageRating, numVotes FROM ratings)"
    return CLEAN_VIEWS + raw_ratings + f"\nSELECT table_name, rows_in, rows_out, rows_in - rows_out AS removed FROM (\n{body}\n)"


DEDUPE_REPEATED_ROWS_SQL = _dedupe_sql()


def _dangling_sql() -> str:
    views = {"titles": "t", "ratings": "r", "akas": "a", "crew": "c", "principals": "p", "people": "n", "episodes": "e"}
    parts = []
    for name, table, column, is_list, target, target_col in REFERENCES:
        src = views[table]
        ids = (
            f"SELECT unnest(string_split({column}, ',')) AS id FROM {src} WHERE {column} IS NOT NULL"
            if is_list
            else f"SELECT {column} AS id FROM {src} WHERE {column} IS NOT NULL"
        )
        parts.append(
            f"SELECT '{name}' AS reference, count(*) AS refs, "
            f"count(*) FILTER (WHERE k.id IS NULL) AS dangling, "
            f"count(DISTINCT CASE WHEN k.id IS NULL THEN i.id END) AS distinct_dangling "
            f"FROM ({ids}) i LEFT JOIN (SELECT DISTINCT {target_col} AS id FROM {views[target]}) k ON i.id = k.id"
        )
    return CLEAN_VIEWS + "\nSELECT reference, refs AS \"references\", dangling, distinct_dangling FROM (\n" + "\nUNION ALL ".join(parts) + "\n)"


DANGLING_REFERENCE_AUDIT_SQL = _dangling_sql()
