"""Static basin attributes: theme ingest, the cleaned attribute table, its profiles, the
seeded train/test split and folds, and the mean-flow feature matrix."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from catchment.columns import (CATEGORY_FEATURE, PLAIN_FEATURES, QN_FEATURES, SQRT_FEATURES, TARGET, THEMES)
from catchment.labels import display_labels
from catchment.operators.attributes import merge_attributes
from catchment.operators.quality import missing_counts
from catchment.operators.quantile_normal import CLIP, apply_landmarks, fit_landmarks
from catchment.operators.quantiles import exact_quantiles
from catchment.operators.sampling import assign_folds as fold_keys
from catchment.operators.sampling import holdout_split as split_keys
from catchment.session import materialize, prepare, run_folder
from catchment.sources.sinks import write_parquet
from catchment.sources.tables import SCHEMAS, read_table, table_exists
from catchment.sql import cols, lit, q, run

MAX_SPARSE_SHARE = 0.005
MISSING_REPORT_SHARE = 0.05
SEED = 42


def joined_themes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full outer join of the six attribute themes on ``basin_id`` (NaN already NULL)."""
    prepare(spark)
    return merge_attributes([read_table(spark, source_dir, t) for t in THEMES])


def _attribute_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "basin_id"]


def sparse_column_report(joined: DataFrame) -> DataFrame:
    """Missing share per attribute over target-bearing rows, and whether cleaning drops it."""
    bearing = joined.filter(f"{q(TARGET)} IS NOT NULL")
    counts = missing_counts(bearing, _attribute_columns(joined))
    return run(f"SELECT column_name, try_divide(CAST(missing_count AS DOUBLE), CAST(n_rows AS DOUBLE)) "
               f"AS missing_share FROM {{t}}", t=counts).selectExpr(
        "column_name", "missing_share", f"missing_share > {lit(MAX_SPARSE_SHARE)} AS dropped")


def clean_attributes(joined: DataFrame) -> DataFrame:
    """Rows with the target, without the columns missing in more than 0.5% of them.

    The kept columns depend on the data, so this step runs one small
    aggregate (one number per column) before its plan is fixed.
    """
    report = sparse_column_report(joined).collect()
    dropped = {r["column_name"] for r in report if r["dropped"] or r["missing_share"] is None}
    keep = ["basin_id"] + [c for c in _attribute_columns(joined) if c not in dropped]
    return joined.filter(f"{q(TARGET)} IS NOT NULL").select(*keep)


def clean_static_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned attribute table: joined themes, target present, sparse columns removed."""
    return clean_attributes(joined_themes(spark, source_dir))


def attribute_missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing count and share of every attribute of the joined themes, flagged above 5%."""
    joined = joined_themes(spark, source_dir)
    counts = missing_counts(joined, _attribute_columns(joined))
    share = "try_divide(CAST(missing_count AS DOUBLE), CAST(n_rows AS DOUBLE))"
    return run(f"SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count, {share} AS missing_share, "
               f"coalesce({share} > {lit(MISSING_REPORT_SHARE)}, FALSE) AS above_5pct FROM {{t}}", t=counts)


def drop_sparse_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute columns with their missing share over target-bearing basins and the drop decision."""
    return sparse_column_report(joined_themes(spark, source_dir))


def describe_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each numeric cleaned attribute."""
    clean = materialize(clean_static_attributes(spark, source_dir))
    numeric = [f.name for f in clean.schema.fields
               if isinstance(f.dataType, T.NumericType) and f.name != "basin_id"]
    long = run(f"SELECT stack({len(numeric)}, "
               + ", ".join(f"{lit(c)}, CAST({q(c)} AS DOUBLE)" for c in numeric)
               + ") AS (column_name, value) FROM {t}", t=clean)
    moments = run("SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, "
                  "min(value) AS min, max(value) AS max FROM {t} GROUP BY column_name", t=long)
    quart = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
    return run("""
      SELECT m.column_name, CAST(m.count AS BIGINT) AS count, m.mean, m.std, m.min,
             max(CASE WHEN x.p = 0.25D THEN x.quantile END) AS q25,
             max(CASE WHEN x.p = 0.5D THEN x.quantile END) AS q50,
             max(CASE WHEN x.p = 0.75D THEN x.quantile END) AS q75, m.max
      FROM {m} m LEFT JOIN {x} x ON m.column_name = x.column_name
      GROUP BY m.column_name, m.count, m.mean, m.std, m.min, m.max""", m=moments, x=quart)


def model_basins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned basins with a positive mean flow: the rows of the mean-flow model.

    The rows are those of the cleaned table; the columns are all joined
    attributes, so that a model input dropped by the 0.5% rule on a small
    table stays available (its missing cells stay NULL).
    """
    return joined_themes(spark, source_dir).filter(f"{q(TARGET)} IS NOT NULL AND {q(TARGET)} > 0")


def holdout_split(spark: SparkSession, source_dir: str, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Seeded 80/20 train/test split of the model basins, exact in size."""
    return split_keys(model_basins(spark, source_dir).select("basin_id"), test_share, seed)


def assign_folds(spark: SparkSession, source_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Seeded assignment of the model basins to k folds whose sizes differ by at most one."""
    return fold_keys(model_basins(spark, source_dir).select("basin_id"), k, seed)


def lithology_key(c: str) -> str:
    """Dominant lithology trimmed and lower-cased; NULL becomes 'other'."""
    return f"coalesce(lower(trim({q(c)})), 'other')"


@dataclass
class FeatureState:
    """Fitted state of the mean-flow feature transform (all of it small)."""

    landmarks: dict[str, list[float]]
    kept_classes: list[str]
    categories: list[str]
    slots: list[tuple[str, str]] = field(default_factory=list)

    def to_rows(self) -> list[tuple]:
        rows = [("landmark", c, i, v, None) for c, marks in self.landmarks.items() for i, v in enumerate(marks)]
        rows += [("kept_class", CATEGORY_FEATURE, i, None, v) for i, v in enumerate(self.kept_classes)]
        rows += [("category", CATEGORY_FEATURE, i, None, v) for i, v in enumerate(self.categories)]
        return rows

    @staticmethod
    def from_rows(rows) -> "FeatureState":
        marks: dict[str, list[tuple[int, float]]] = {c: [] for c in QN_FEATURES}
        kept, cats = [], []
        for kind, column, i, num, text in rows:
            if kind == "landmark":
                marks.setdefault(column, []).append((i, num))
            elif kind == "kept_class":
                kept.append((i, text))
            else:
                cats.append((i, text))
        return FeatureState({c: [v for _, v in sorted(m)] for c, m in marks.items()},
                            [v for _, v in sorted(kept)], [v for _, v in sorted(cats)])


STATE_SCHEMA = "kind string, column string, idx int, num double, text string"


def fit_lithology(train: DataFrame, keep: int = 6) -> tuple[list[str], list[str]]:
    """The ``keep`` most frequent classes among training rows (ties by name) and the sorted
    grouped categories.  One row per distinct class reaches the driver."""
    counts = run(f"SELECT {lithology_key(CATEGORY_FEATURE)} AS cls, count(1) AS n FROM {{t}} GROUP BY 1",
                 t=train).collect()
    ranked = sorted(((r["n"], r["cls"]) for r in counts), key=lambda x: (-x[0], x[1]))
    kept = [c for _, c in ranked[:keep]]
    grouped = {c if c in kept else "other" for _, c in ranked}
    return kept, sorted(grouped)


def lith_group_sql(kept: list[str]) -> str:
    if not kept:
        return "'other'"
    return (f"CASE WHEN {lithology_key(CATEGORY_FEATURE)} IN ({', '.join(lit(k) for k in kept)}) "
            f"THEN {lithology_key(CATEGORY_FEATURE)} ELSE 'other' END")


def onehot_sql(group_expr: str, categories: list[str]) -> str:
    slots = ", ".join(f"CASE WHEN {group_expr} = {lit(c)} THEN 1 ELSE 0 END" for c in categories)
    return f"array({slots})" if categories else "CAST(array() AS ARRAY<INT>)"


def fit_features(train: DataFrame, n_quantiles: int = 1000) -> FeatureState:
    kept, cats = fit_lithology(train)
    state = FeatureState(fit_landmarks(train, QN_FEATURES, n_quantiles), kept, cats)
    state.slots = feature_slots(state)
    return state


def feature_slots(state: FeatureState) -> list[tuple[str, str]]:
    """``(source_column, label)`` per feature slot, in slot order."""
    slots = [(c, f"{c} (QN)") for c in QN_FEATURES] + [(c, f"{c} (sqrt)") for c in SQRT_FEATURES]
    slots += [(c, c) for c in PLAIN_FEATURES]
    slots += [(CATEGORY_FEATURE, f"{CATEGORY_FEATURE}_{cat}") for cat in state.categories]
    return slots


def feature_columns(df: DataFrame, state: FeatureState, extra: list[str]) -> DataFrame:
    """One column per feature slot (``f00``, ``f01``, ...), plus ``extra`` columns."""
    qn = apply_landmarks(df, state.landmarks, ["basin_id"] + SQRT_FEATURES + PLAIN_FEATURES
                         + [CATEGORY_FEATURE] + extra)
    group = lith_group_sql(state.kept_classes)
    exprs = [f"CAST({q(c)} AS DOUBLE)" for c in QN_FEATURES]
    exprs += [f"CASE WHEN {q(c)} >= 0 THEN sqrt({q(c)}) END" for c in SQRT_FEATURES]
    exprs += [f"CAST({q(c)} AS DOUBLE)" for c in PLAIN_FEATURES]
    exprs += [f"CASE WHEN ({group}) = {lit(c)} THEN 1.0D ELSE 0.0D END" for c in state.categories]
    named = ", ".join(f"{e} AS f{i:02d}" for i, e in enumerate(exprs))
    extra_sql = "".join(", " + q(c) for c in extra)
    return run(f"SELECT basin_id{extra_sql}, {group} AS lith_group, {named} FROM {{t}}", t=qn)


def slot_names(state: FeatureState) -> list[str]:
    return [f"f{i:02d}" for i in range(len(feature_slots(state)))]


def labelled_basins(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Model basins with ``label = ln(q_mean)`` and their holdout split, and the training rows."""
    basins = model_basins(spark, source_dir)
    split = split_keys(basins.select("basin_id"), 0.2, SEED)
    rows = materialize(run(f"SELECT b.*, ln(b.{q(TARGET)}) AS label, s.split FROM {{b}} b JOIN {{s}} s "
                           f"ON b.basin_id = s.basin_id", b=basins, s=split))
    return rows, rows.filter("split = 'train'")


def quantile_normalize_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eleven attributes through their training-basin empirical distribution, then the normal quantile."""
    rows, train = labelled_basins(spark, source_dir)
    marks = fit_landmarks(train, QN_FEATURES)
    return apply_landmarks(rows, marks, ["basin_id"])


def lithology_one_hot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grouped dominant lithology (six most common training classes, else 'other') and its one-hot slots."""
    rows, train = labelled_basins(spark, source_dir)
    kept, cats = fit_lithology(train)
    group = lith_group_sql(kept)
    return run(f"SELECT basin_id, {group} AS lith_group, {onehot_sql(f'({group})', cats)} AS onehot FROM {{t}}",
               t=rows)


def mean_flow_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature array (quantile-normal, square-root, unchanged, one-hot), log target and split per basin."""
    rows, train = labelled_basins(spark, source_dir)
    state = fit_features(train)
    wide = feature_columns(rows, state, ["label", "split"])
    return run(f"SELECT basin_id, array({cols(slot_names(state))}) AS features, label, split FROM {{t}}", t=wide)


def feature_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable name of every feature slot, in slot order."""
    rows, train = labelled_basins(spark, source_dir)
    kept, cats = fit_lithology(train)
    slots = feature_slots(FeatureState({}, kept, cats))
    values = ", ".join(f"({i}, {lit(src)}, {lit(label)})" for i, (src, label) in enumerate(slots))
    base = run(f"SELECT * FROM (VALUES {values}) AS v(slot, source_column, raw) "
               f"WHERE EXISTS (SELECT 1 FROM {{t}})", t=train)
    return base.selectExpr("CAST(slot AS INT) AS slot", "source_column",
                           r"regexp_replace(raw, '[\\[\\]<]', '_') AS label")


def basin_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned gauge record per basin with its cluster."""
    prepare(spark)
    gauges = read_table(spark, source_dir, "gauges").filter("basin_id IS NOT NULL")
    clusters = read_table(spark, source_dir, "basin_clusters").filter("basin_id IS NOT NULL")
    return run(r"""
      SELECT g.basin_id, upper(trim(g.country)) AS country,
             trim(regexp_replace(g.gauge_name, '\\s+', ' ')) AS gauge_name, g.river, g.area_estre,
             g.lon, g.lat, c.kmeans_cluster
      FROM {g} g LEFT JOIN {c} c ON g.basin_id = c.basin_id""", g=gauges, c=clusters)


def export_display_labels(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned attribute table with display labels as column names, written as CSV."""
    clean = clean_static_attributes(spark, source_dir)
    labels = display_labels()
    renamed = clean.withColumnsRenamed({c: labels[c] for c in clean.columns if c in labels})
    out = out_dir or run_folder(spark, "export_display_labels")
    renamed.write.mode("errorifexists").option("header", True).csv(f"{out}/attributes_csv")
    return renamed


EXPECTED_TABLES = THEMES + ["gauges"]


def ingest_attribute_themes(spark: SparkSession, source_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Which attribute tables exist, with row, basin and repeated-key counts; absent ones are reported."""
    prepare(spark)
    parts = []
    for name in tables or EXPECTED_TABLES:
        if table_exists(spark, source_dir, name):
            t = read_table(spark, source_dir, name)
            parts.append(run(f"SELECT {lit(name)} AS table_name, TRUE AS present, CAST(coalesce(sum(c), 0) AS BIGINT) AS n_rows, "
                             f"count(basin_id) AS n_basins, CAST(count_if(c > 1) AS BIGINT) AS n_dup_keys "
                             f"FROM (SELECT basin_id, count(1) AS c FROM {{t}} GROUP BY basin_id)", t=t))
        else:
            parts.append(spark.createDataFrame(
                [(name, False, None, None, None)],
                "table_name string, present boolean, n_rows bigint, n_basins bigint, n_dup_keys bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_feature_state(spark: SparkSession, state: FeatureState, path: str) -> None:
    write_parquet(spark.createDataFrame(state.to_rows(), STATE_SCHEMA), path)


def read_feature_state(spark: SparkSession, path: str) -> FeatureState:
    rows = spark.read.parquet(path).collect()
    state = FeatureState.from_rows([(r["kind"], r["column"], r["idx"], r["num"], r["text"]) for r in rows])
    state.slots = feature_slots(state)
    return state


__all__ = ["SCHEMAS"]


# Reference SQL (DuckDB dialect) over the raw theme tables: the missing profile of the joined
# themes, the sparse-column screen over target-bearing basins, and the gauge catalogue.
def _is_missing(name: str, dtype: T.DataType) -> str:
    return f"{name} IS NULL OR isnan({name})" if isinstance(dtype, T.DoubleType) else f"{name} IS NULL"


_THEME_FIELDS = [(f.name, f.dataType) for t in THEMES for f in SCHEMAS[t].fields if f.name != "basin_id"]
_ATTRS = ", ".join(n for n, _ in _THEME_FIELDS)
_MISSING_COUNTS = ", ".join(f"count(*) FILTER (WHERE {_is_missing(n, d)}) AS {n}" for n, d in _THEME_FIELDS)
JOINED_THEMES_CTE = f"""
  joined AS (SELECT * FROM {THEMES[0]} {" ".join(f"FULL JOIN {t} USING (basin_id)" for t in THEMES[1:])})"""

ATTRIBUTE_MISSING_PROFILE_SQL = f"""WITH {JOINED_THEMES_CTE},
  counts AS (SELECT count(*) AS joined_rows, {_MISSING_COUNTS} FROM joined)
  SELECT column_name, missing_count, missing_count / joined_rows AS missing_share,
         missing_count / joined_rows > {MISSING_REPORT_SHARE} AS above_5pct
  FROM counts UNPIVOT (missing_count FOR column_name IN ({_ATTRS}))"""

DROP_SPARSE_COLUMNS_SQL = f"""WITH {JOINED_THEMES_CTE},
  counts AS (SELECT count(*) AS target_rows, {_MISSING_COUNTS} FROM joined
             WHERE {TARGET} IS NOT NULL AND NOT isnan({TARGET}))
  SELECT column_name, missing_count / target_rows AS missing_share,
         missing_count / target_rows > {MAX_SPARSE_SHARE} AS dropped
  FROM counts UNPIVOT (missing_count FOR column_name IN ({_ATTRS}))"""

BASIN_CATALOGUE_SQL = """
  SELECT g.basin_id, upper(regexp_replace(g.country, '^\\s+|\\s+$', '', 'g')) AS country,
         nfc_normalize(regexp_replace(regexp_replace(g.gauge_name, '\\s+', ' ', 'g'), '^ | $', '', 'g'))
           AS gauge_name,
         g.river, CASE WHEN isnan(g.area_estre) THEN NULL ELSE g.area_estre END AS area_estre,
         CASE WHEN isnan(g.lon) THEN NULL ELSE g.lon END AS lon, CASE WHEN isnan(g.lat) THEN NULL ELSE g.lat END AS lat,
         c.kmeans_cluster
  FROM gauges g LEFT JOIN basin_clusters c ON g.basin_id = c.basin_id"""

MODEL_KEYS_CTE = f"""{JOINED_THEMES_CTE},
  model_keys AS (
    SELECT basin_id, row_number() OVER (ORDER BY md5('{SEED}:' || basin_id), basin_id) AS position,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT basin_id FROM joined WHERE {TARGET} > 0 AND NOT isnan({TARGET})))"""

HOLDOUT_SPLIT_SQL = f"""WITH {MODEL_KEYS_CTE}
  SELECT basin_id, CASE WHEN position <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM model_keys"""

ASSIGN_FOLDS_SQL = f"""WITH {MODEL_KEYS_CTE},
  cut AS (SELECT *, n // 5 AS base, n % 5 AS rem FROM model_keys)
  SELECT basin_id, CAST(CASE WHEN position <= rem * (base + 1) THEN (position - 1) // (base + 1) + 1
                             ELSE rem + (position - rem * (base + 1) - 1) // base + 1 END AS INTEGER) AS fold
  FROM cut"""

_NUMERIC_FIELDS = [n for n, d in _THEME_FIELDS if isinstance(d, (T.DoubleType, T.IntegerType))]

DESCRIBE_ATTRIBUTES_SQL = f"""WITH {JOINED_THEMES_CTE},
  bearing AS (SELECT * FROM joined WHERE {TARGET} IS NOT NULL AND NOT isnan({TARGET})),
  shares AS (
    SELECT column_name, missing_count / target_rows AS share FROM (
      SELECT count(*) AS target_rows, {_MISSING_COUNTS} FROM bearing)
    UNPIVOT (missing_count FOR column_name IN ({_ATTRS}))),
  long AS (
    SELECT column_name, value FROM (
      SELECT {", ".join(f"CASE WHEN {_is_missing(n, d)} THEN NULL ELSE CAST({n} AS DOUBLE) END AS {n}"
                        for n, d in _THEME_FIELDS if n in _NUMERIC_FIELDS)} FROM bearing)
    UNPIVOT (value FOR column_name IN ({", ".join(_NUMERIC_FIELDS)})))
  SELECT l.column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
         quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
         max(value) AS max
  FROM long l JOIN shares s ON l.column_name = s.column_name
  WHERE s.share <= {MAX_SPARSE_SHARE}
  GROUP BY l.column_name"""

LITHOLOGY_CTE = f"""{MODEL_KEYS_CTE},
  classed AS (
    SELECT k.basin_id, CASE WHEN k.position <= ceil(0.2 * k.n) THEN 'test' ELSE 'train' END AS split,
           coalesce(lower(trim(j.lit_dom)), 'other') AS cls
    FROM model_keys k JOIN joined j ON k.basin_id = j.basin_id),
  kept AS (
    SELECT cls FROM (SELECT cls, count(*) AS n FROM classed WHERE split = 'train' GROUP BY cls)
    ORDER BY n DESC, cls LIMIT 6),
  grouped AS (
    SELECT basin_id, split, CASE WHEN cls IN (SELECT cls FROM kept) THEN cls ELSE 'other' END AS lith_group
    FROM classed),
  categories AS (
    SELECT coalesce(list(lith_group ORDER BY lith_group), []) AS cats
    FROM (SELECT DISTINCT lith_group FROM grouped WHERE split = 'train'))"""

LITHOLOGY_ONE_HOT_SQL = f"""WITH {LITHOLOGY_CTE}
  SELECT g.basin_id, g.lith_group,
         CAST(list_transform(c.cats, lambda x: CASE WHEN g.lith_group = x THEN 1 ELSE 0 END) AS INTEGER[]) AS onehot
  FROM grouped g CROSS JOIN categories c"""

_FIXED_SLOTS = ([(c, f"{c} (QN)") for c in QN_FEATURES] + [(c, f"{c} (sqrt)") for c in SQRT_FEATURES]
                + [(c, c) for c in PLAIN_FEATURES])

FEATURE_LABELS_SQL = f"""WITH {LITHOLOGY_CTE},
  slots AS (
    SELECT * FROM (VALUES {", ".join(f"({i}, '{src}', '{label}')" for i, (src, label) in enumerate(_FIXED_SLOTS))})
      t(slot, source_column, raw)
    UNION ALL
    SELECT {len(_FIXED_SLOTS)} + i - 1, '{CATEGORY_FEATURE}', '{CATEGORY_FEATURE}_' || cat
    FROM (SELECT unnest(cats) AS cat, generate_subscripts(cats, 1) AS i FROM categories))
  SELECT CAST(slot AS INTEGER) AS slot, source_column, regexp_replace(raw, '[\\[\\]<]', '_', 'g') AS label
  FROM slots WHERE EXISTS (SELECT 1 FROM classed WHERE split = 'train')"""

INGEST_ATTRIBUTE_THEMES_SQL = "\n  UNION ALL ".join(
    f"SELECT '{name}' AS table_name, TRUE AS present, CAST(coalesce(sum(c), 0) AS BIGINT) AS n_rows, "
    f"count(basin_id) AS n_basins, count(*) FILTER (WHERE c > 1) AS n_dup_keys "
    f"FROM (SELECT basin_id, count(*) AS c FROM {name} GROUP BY basin_id)" for name in EXPECTED_TABLES)

# Reference SQL for the quantile normalisation, with its own inverse normal: Acklam's rational
# approximation (relative error about 1e-9), not the AS 241 algorithm that the job uses.
# Acklam's published coefficients, highest power first: central numerator (a), central
# denominator (b), tail numerator (c) and tail denominator (d).
_ACKLAM_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
             1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
_ACKLAM_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
             6.680131188771972e+01, -1.328068155288572e+01, 1.0]
_ACKLAM_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
             -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
_ACKLAM_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
             3.754408661907416e+00, 1.0]
_ACKLAM_LOW = 0.02425


def _horner(coefs: list[float], x: str) -> str:
    expr = repr(coefs[0])
    for c in coefs[1:]:
        expr = f"({expr} * {x} + {c!r})"
    return expr


def _clipped(expr: str) -> str:
    return f"least(greatest({expr}, {CLIP!r}), {-CLIP!r})"


_QN_LEVELS = "[" + ", ".join(repr(j / 999) for j in range(1000)) + "]"

QUANTILE_NORMALIZE_ATTRIBUTES_SQL = f"""WITH {MODEL_KEYS_CTE},
  vals AS (
    SELECT k.basin_id, CASE WHEN k.position <= ceil(0.2 * k.n) THEN 'test' ELSE 'train' END AS split,
           {", ".join(f"CASE WHEN isnan(j.{c}) THEN NULL ELSE j.{c} END AS {c}" for c in QN_FEATURES)}
    FROM model_keys k JOIN joined j ON k.basin_id = j.basin_id),
  long AS (
    SELECT basin_id, split, column_name, CAST(value AS DOUBLE) AS x
    FROM vals UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(QN_FEATURES)}))),
  marks AS (
    SELECT column_name, CASE WHEN count(*) <= 1000 THEN list(x ORDER BY x) ELSE quantile_cont(x, {_QN_LEVELS}) END AS lm
    FROM long WHERE split = 'train' AND x IS NOT NULL GROUP BY column_name),
  placed AS (
    SELECT l.basin_id, l.column_name, l.x, m.lm, len(m.lm) AS mm,
           len(list_filter(m.lm, lambda t: t <= l.x)) - 1 AS j0, len(list_filter(m.lm, lambda t: t < l.x)) AS k0
    FROM long l LEFT JOIN marks m ON l.column_name = m.column_name),
  probs AS (
    SELECT basin_id, column_name, CASE
        WHEN x IS NULL OR lm IS NULL THEN NULL
        WHEN x - 1e-7 < lm[1] THEN 0.0
        WHEN x + 1e-7 > lm[mm] THEN 1.0
        ELSE 0.5 * ((j0 + (x - lm[j0 + 1]) / (lm[j0 + 2] - lm[j0 + 1])) / (mm - 1)
                    + (k0 - (lm[k0 + 1] - x) / (lm[k0 + 1] - lm[k0])) / (mm - 1)) END AS p
    FROM placed),
  terms AS (
    SELECT basin_id, column_name, p, p - 0.5 AS qc,
           CASE WHEN p > 0 AND p < {_ACKLAM_LOW} THEN sqrt(-2 * ln(p)) END AS ql,
           CASE WHEN p < 1 AND p > 1 - {_ACKLAM_LOW} THEN sqrt(-2 * ln(1 - p)) END AS qu
    FROM probs),
  scores AS (
    SELECT basin_id, column_name, CASE
        WHEN p IS NULL THEN NULL
        WHEN p <= 0 THEN {CLIP!r}
        WHEN p >= 1 THEN {-CLIP!r}
        WHEN p < {_ACKLAM_LOW} THEN {_clipped(f"{_horner(_ACKLAM_C, 'ql')} / {_horner(_ACKLAM_D, 'ql')}")}
        WHEN p > 1 - {_ACKLAM_LOW} THEN {_clipped(f"-{_horner(_ACKLAM_C, 'qu')} / {_horner(_ACKLAM_D, 'qu')}")}
        ELSE {_clipped(f"{_horner(_ACKLAM_A, 'qc * qc')} * qc / {_horner(_ACKLAM_B, 'qc * qc')}")} END AS z
    FROM terms)
  SELECT basin_id, {", ".join(f"max(z) FILTER (WHERE column_name = '{c}') AS {c}" for c in QN_FEATURES)}
  FROM scores GROUP BY basin_id"""
