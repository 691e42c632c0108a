"""Classifier features: dictionaries, encoding, exact splits, scaling and
class balancing.

Splits and draws are keyed on a seeded hash of row_id, so the same seed
gives the same rows however the table is partitioned.  Per-class ranks are
found without a window over a whole class (a class can hold most of the
rows): rows are counted per (class, hash bucket), running totals are taken
over that small table, and only the one bucket per class that straddles the
quota is ranked row by row.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.operators import clean as CL
from reelframe.operators.catalog_sql import CLEAN_CATALOG_SQL, SERVING_TABLE_SQL
from reelframe.operators import columns as C
from reelframe.operators.ranking import dense_positions

NULL_TEXT = "nan"
FILM_RATINGS = ("G", "PG", "PG-13", "R", "NC-17", "UR")

FAIR = ["primary_genre_enc", "primary_country_enc", "rating_enc", "release_year", "year_added"]
FULL = FAIR + ["duration_value", "director_known"]
BUSINESS = ["primary_genre_enc", "primary_country_enc", "rating_enc", "release_year"]
BALANCED = ["primary_genre_enc", "secondary_genre_enc", "primary_country_enc", "rating_enc",
            "release_year", "year_added", "num_genres", "num_countries"]
GENRE_BLIND = ["primary_country_enc", "rating_enc", "release_year", "year_added", "num_countries"]
PRESETS = {"fair": FAIR, "full": FULL, "business": BUSINESS, "balanced": BALANCED,
           "genre_blind": GENRE_BLIND}
LEAKY = ("duration_value", "director_known")

# Hash buckets per class used to rank rows without gathering a class.
BUCKET_BITS = 16


# ---------------------------------------------------------------------------
# Dictionaries

def label_encode(df: DataFrame, features) -> DataFrame:
    """(feature, value, code): codes 0..k-1 per feature in ascending
    code-point order of its distinct values; null is coded as 'nan'."""
    long = (df.select(*[F.coalesce(F.col(c), F.lit(NULL_TEXT)).alias(c) for c in features])
            .unpivot([], list(features), "feature", "value").distinct())
    return dense_positions(long, "feature", "value", "pos").select(
        "feature", "value", (F.col("pos") - 1).cast("int").alias("code"))


def apply_encoding(df: DataFrame, dictionary: DataFrame, features, null_as_text: bool = False,
                   suffix: str = "_enc") -> DataFrame:
    """Add <feature>_enc codes; a value missing from the dictionary (and a
    null, unless null_as_text) gets code 0.  One join per feature against
    its dictionary, which adaptive execution broadcasts when small."""
    out = df
    for f in features:
        d = dictionary.filter(F.col("feature") == f).select(
            F.col("value").alias(f"_v_{f}"), F.col("code").alias(f + suffix))
        key = F.coalesce(F.col(f), F.lit(NULL_TEXT)) if null_as_text else F.col(f)
        out = (out.join(d, key == F.col(f"_v_{f}"), "left").drop(f"_v_{f}")
               .withColumn(f + suffix, F.coalesce(F.col(f + suffix), F.lit(0)).cast("int")))
    return out


# ---------------------------------------------------------------------------
# Feature tables

def catalog_features(clean: DataFrame) -> DataFrame:
    """Uncoded features of the batch classifier: clean rows with a release
    year; medians taken over the whole clean catalog first."""
    imputed = CL.impute_median(clean, ["duration_value", "year_added"])
    return imputed.filter(F.col("release_year").isNotNull()).select(
        S.ID, F.col("type").alias("label"),
        F.coalesce(C.primary_genre_expr(), F.lit(NULL_TEXT)).alias("primary_genre"),
        F.coalesce(C.first_part("country"), F.lit(NULL_TEXT)).alias("primary_country"),
        F.coalesce(F.col("rating"), F.lit(NULL_TEXT)).alias("rating"),
        "release_year", "year_added", "duration_value",
        C.known_flag_expr().alias("director_known"))


def serving_features(serving: DataFrame) -> DataFrame:
    """Uncoded features of the dashboard classifier: serving rows with a
    release year, plus second genre and genre and country counts."""
    tags = C.tag_feature_columns()
    return serving.filter(F.col("release_year").isNotNull()).select(
        S.ID, F.col("type").alias("label"), "primary_genre", tags["secondary_genre"].alias("secondary_genre"),
        "primary_country", "rating", "release_year", "year_added",
        tags["num_genres"].alias("num_genres"), tags["num_countries"].alias("num_countries"),
        "duration_value", "director_known")


def encode_features(raw_features: DataFrame, categorical) -> tuple[DataFrame, DataFrame]:
    """Fit dictionaries on the whole table (features and label) and code it.
    Returns (coded rows with label_code, dictionary)."""
    dictionary = label_encode(raw_features.withColumnRenamed("label", "type"),
                              list(categorical) + ["type"])
    coded = apply_encoding(raw_features, dictionary, categorical, null_as_text=True)
    label_dict = dictionary.filter(F.col("feature") == "type").select(
        F.col("value").alias("label"), F.col("code").alias("label_code"))
    coded = coded.join(label_dict, coded["label"].eqNullSafe(label_dict["label"]), "left").drop(
        label_dict["label"])
    return coded, dictionary


def prepare_features(clean: DataFrame, preset: str = "full",
                     use_duration: bool = True, use_director: bool = True) -> DataFrame:
    """The batch classifier's coded feature table for 'full' or 'fair'."""
    coded, _ = encode_features(catalog_features(clean), ["primary_genre", "primary_country", "rating"])
    cols = [c for c in PRESETS[preset]
            if (use_duration or c != "duration_value") and (use_director or c != "director_known")]
    return coded.select(S.ID, "label", "label_code", *cols)


# ---------------------------------------------------------------------------
# Splits

def _hash(seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), F.col(S.ID))


def class_quotas(df: DataFrame, label: str, test: float) -> DataFrame:
    """(label, n, quota): T = ceil(test * N) test rows shared by class in
    proportion, the largest remainders (ties by class) taking one more."""
    return quotas_of_counts(df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c")), label, test)


def quotas_of_counts(counts: DataFrame, label: str, test: float) -> DataFrame:
    """The quotas of class_quotas from a table of (label, n_c)."""
    # The class table has one row per class, so windows over all of it are
    # cheap.
    everything = Window.partitionBy()
    total = F.sum("n_c").over(everything)
    base = counts.select(label, "n_c", total.alias("n_all"), F.ceil(F.lit(test) * total).alias("n_test"))
    # Products of two row counts outgrow 64 bits from some billions of rows on.
    share = F.col("n_test").cast("decimal(19,0)") * F.col("n_c").cast("decimal(18,0)")
    rem = (share % F.col("n_all").cast("decimal(19,0)")).cast("long")
    whole = F.expr("CAST(n_test AS DECIMAL(19,0)) * CAST(n_c AS DECIMAL(18,0)) DIV CAST(n_all AS DECIMAL(19,0))")
    base = base.select(label, "n_c", whole.cast("long").alias("q0"), rem.alias("rem"), "n_test")
    rank = F.row_number().over(everything.orderBy(F.col("rem").desc(), F.col(label).asc()))
    extra = F.col("n_test") - F.sum("q0").over(everything)
    return base.select(label, F.col("n_c").alias("n"),
                       (F.col("q0") + F.when(rank <= extra, 1).otherwise(0)).cast("long").alias("quota"))


def first_k_per_class(df: DataFrame, label: str, quotas: DataFrame, seed: int,
                      flag: str = "is_test") -> DataFrame:
    """Flag the first `quota` rows of each class in seeded hash order."""
    keyed = df.select(S.ID, label, _hash(seed).alias("_h")).withColumn(
        "_b", F.shiftright("_h", 64 - BUCKET_BITS))
    buckets = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    before = F.coalesce(F.sum("_nb").over(Window.partitionBy(label).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    buckets = buckets.select(label, "_b", "_nb", before.alias("_before")).join(
        quotas.select(label, "quota"), label)
    # Bounded by classes x 2^BUCKET_BITS rows, so safe to broadcast.
    marked = keyed.join(F.broadcast(buckets), [label, "_b"])
    whole = marked.filter((F.col("_before") + F.col("_nb") <= F.col("quota")) | (F.col("_before") >= F.col("quota")))
    whole = whole.select(S.ID, label, (F.col("_before") < F.col("quota")).alias(flag))
    split = marked.filter((F.col("_before") < F.col("quota")) & (F.col("_before") + F.col("_nb") > F.col("quota")))
    rank = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", S.ID))
    split = split.select(S.ID, label, (F.col("_before") + rank <= F.col("quota")).alias(flag))
    return whole.unionByName(split)


def train_test_split(df: DataFrame, test: float = 0.2, seed: int = 42, stratify: bool = True,
                     label: str = "label") -> DataFrame:
    """(row_id, label, is_test): exactly ceil(test * N) test rows, shared by
    class by largest remainder when stratified."""
    if stratify:
        quotas = class_quotas(df, label, test)
        return first_k_per_class(df, label, quotas, seed)
    one = df.withColumn("_all", F.lit(1))
    quotas = class_quotas(one, "_all", test)
    flags = first_k_per_class(one, "_all", quotas, seed)
    return flags.join(df.select(S.ID, label), S.ID).select(S.ID, label, "is_test")


# ---------------------------------------------------------------------------
# Scaling and balancing

def fit_standard_scale(train: DataFrame, cols) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column over the training rows
    (a deviation of 0 is taken as 1).  One aggregate row to the driver."""
    row = train.agg(*[F.struct(F.avg(F.col(c).cast("double")).alias("m"),
                               F.stddev_pop(F.col(c).cast("double")).alias("s")).alias(c) for c in cols]).first()
    out = {}
    for c in cols:
        m, s = row[c]["m"], row[c]["s"]
        out[c] = (m if m is not None else 0.0, s if s not in (None, 0.0) else 1.0)
    return out


def apply_standard_scale(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    return df.select(*[((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c) if c in params
                       else F.col(c) for c, (m, s) in
                       [(c, params.get(c, (0.0, 1.0))) for c in df.columns]])


def class_positions(df: DataFrame, label: str, seed: int) -> DataFrame:
    """(row_id, label, position): rows numbered from 0 within their class, in
    seeded hash order, without gathering a class in one task."""
    keyed = df.select(S.ID, label, _hash(seed).alias("_h")).withColumn("_b", F.shiftright("_h", 64 - BUCKET_BITS))
    buckets = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    before = F.coalesce(F.sum("_nb").over(Window.partitionBy(label).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", S.ID)) - 1
    # Bounded by classes x 2^BUCKET_BITS rows, so safe to broadcast.
    return (keyed.join(F.broadcast(buckets.select(label, "_b", before.alias("_before"))), [label, "_b"])
            .select(S.ID, label, (F.col("_before") + place).alias("position")))


def oversample_minority(train: DataFrame, label: str = "label", seed: int = 42) -> DataFrame:
    """(row_id, copy, label): every training row once (copy 0), plus rows of
    each smaller class drawn uniformly with replacement until it matches the
    largest class; copy counts a row's extra draws from 1.

    Rows get a dense index inside their class (hash-bucket ranks, as in the
    split); draws are generated in parallel with spark.range and hashed to
    an index, then joined back on (class, index).
    """
    spark = train.sparkSession
    counts = [(r[0], r[1]) for r in train.groupBy(label).agg(F.count(F.lit(1))).collect()]
    base = train.select(S.ID, label, F.lit(0).alias("copy"))
    if not counts:
        return base.select(S.ID, "copy", label)
    largest = max(n for _, n in counts)
    needs = [(c, n, largest - n) for c, n in sorted(counts, key=lambda x: (x[0] is None, x[0])) if n < largest]
    total = sum(d for _, _, d in needs)
    if total == 0:
        return base.select(S.ID, "copy", label)
    indexed = class_positions(train, label, seed).withColumnRenamed("position", "_idx")
    # Draw g in [0, total): the class owning g's offset range, and a hashed
    # index into that class.  The class table has one entry per class.
    cls, local, size = F.lit(None).cast("string"), F.lit(None).cast("long"), F.lit(None).cast("long")
    offset = 0
    for c, n, d in needs:
        inside = (F.col("id") >= offset) & (F.col("id") < offset + d)
        cls = F.when(inside, F.lit(c)).otherwise(cls)
        local = F.when(inside, F.col("id") - offset).otherwise(local)
        size = F.when(inside, F.lit(n)).otherwise(size)
        offset += d
    draws = spark.range(total).select(cls.alias(label), local.alias("_draw"), size.alias("_n"))
    draws = draws.select(label, "_draw", F.pmod(F.xxhash64(F.lit(seed), F.col(label), F.col("_draw")),
                                                F.col("_n")).alias("_idx"))
    drawn = draws.join(indexed, [label, "_idx"]).select(S.ID, label, "_draw")
    # A row of a tiny class can be drawn very many times, so its copies are
    # numbered with the range-partitioned numbering, not one window task.
    numbered = dense_positions(drawn.select(S.ID, "_draw"), S.ID, "_draw", "copy")
    copies = numbered.join(drawn.select(S.ID, label, "_draw"), [S.ID, "_draw"]).select(S.ID, label, "copy")
    return base.unionByName(copies).select(S.ID, "copy", label)


def balanced_class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """(label, n, weight) with weight = N / (K * n_c)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    k = F.count(F.lit(1)).over(Window.partitionBy())
    return counts.select(F.col(label).alias("label"), "n", (total / (k * F.col("n"))).alias("weight"))


def class_balance_report(split: DataFrame, balanced: DataFrame, label: str = "label") -> DataFrame:
    """(stage, label, n) for the test rows, the training rows, and the
    training rows after balancing."""
    def counts(df, stage):
        return df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(stage).alias("stage"), F.col(label).alias("label"), "n")
    return (counts(split.filter(F.col("is_test")), "test")
            .unionByName(counts(split.filter(~F.col("is_test")), "train"))
            .unionByName(counts(balanced, "balanced")))


def flag_ambiguous_expr(rating: str = "rating", genre: str = "secondary_genre") -> F.Column:
    return F.coalesce(F.col(rating).isin(*FILM_RATINGS) & F.col(genre).contains("TV"), F.lit(False))


def flag_ambiguous(requests: DataFrame) -> DataFrame:
    """(request_id, ambiguous): a film rating paired with a TV second genre."""
    return requests.select("request_id", flag_ambiguous_expr().alias("ambiguous"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, for tests.

_STRIP = "regexp_replace({0}, '^[\\t-\\r\\x{{85}}\\p{{Z}}]+|[\\t-\\r\\x{{85}}\\p{{Z}}]+$', '', 'g')"

SERVING_FEATURES_SQL = f"""
SELECT row_id, type AS label, primary_genre,
       coalesce(list_filter(list_transform(string_split(listed_in, ','), lambda x: {_STRIP.format('x')}),
                            lambda x: x <> '')[2], 'None') AS secondary_genre,
       primary_country, rating
FROM ({SERVING_TABLE_SQL}) WHERE release_year IS NOT NULL
"""

LABEL_ENCODE_SQL = f"""
WITH f AS ({SERVING_FEATURES_SQL}),
long AS (SELECT 'primary_genre' AS feature, coalesce(primary_genre, 'nan') AS value FROM f
         UNION SELECT 'secondary_genre', coalesce(secondary_genre, 'nan') FROM f
         UNION SELECT 'primary_country', coalesce(primary_country, 'nan') FROM f
         UNION SELECT 'rating', coalesce(rating, 'nan') FROM f
         UNION SELECT 'type', coalesce(label, 'nan') FROM f)
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code
FROM long
"""

APPLY_ENCODING_SQL = f"""
WITH d AS ({LABEL_ENCODE_SQL})
SELECT r.request_id,
       coalesce((SELECT code FROM d WHERE feature = 'primary_genre' AND value = r.primary_genre), 0) AS primary_genre_enc,
       coalesce((SELECT code FROM d WHERE feature = 'secondary_genre' AND value = r.secondary_genre), 0) AS secondary_genre_enc,
       coalesce((SELECT code FROM d WHERE feature = 'primary_country' AND value = r.primary_country), 0) AS primary_country_enc,
       coalesce((SELECT code FROM d WHERE feature = 'rating' AND value = r.rating), 0) AS rating_enc
FROM scoring_requests r
"""

FLAG_AMBIGUOUS_SQL = """
SELECT request_id,
       coalesce(rating IN ('G', 'PG', 'PG-13', 'R', 'NC-17', 'UR') AND contains(secondary_genre, 'TV'), false)
         AS ambiguous
FROM scoring_requests
"""


def _quota_sql(labels_sql: str) -> str:
    """Per-class test quotas of an exact stratified 20% split."""
    return f"""
    c AS (SELECT label, count(*) AS n FROM ({labels_sql}) GROUP BY label),
    t AS (SELECT CAST(ceil(0.2 * sum(n)) AS BIGINT) AS tt, sum(n) AS nn FROM c),
    q AS (SELECT label, n, CAST(floor(tt * n / nn) AS BIGINT) AS q0,
                 tt * n - CAST(floor(tt * n / nn) AS BIGINT) * nn AS rem, tt FROM c, t),
    r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rk,
                 tt - sum(q0) OVER () AS extra FROM q),
    quota AS (SELECT label, n, q0 + CASE WHEN rk <= extra THEN 1 ELSE 0 END AS quota FROM r)"""


CLASS_BALANCE_REPORT_SQL = f"""
WITH {_quota_sql(f"SELECT label FROM ({SERVING_FEATURES_SQL})")}
SELECT 'test' AS stage, label, quota AS n FROM quota
UNION ALL SELECT 'train', label, n - quota FROM quota
UNION ALL SELECT 'balanced', label, (SELECT max(n - quota) FROM quota) FROM quota
"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH {_quota_sql(f"SELECT type AS label FROM ({CLEAN_CATALOG_SQL}) WHERE release_year IS NOT NULL")},
tr AS (SELECT label, n - quota AS n FROM quota)
SELECT label, n, (SELECT sum(n) FROM tr) / ((SELECT count(*) FROM tr) * n) AS weight FROM tr
"""

PREPARE_FEATURES_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL}),
f AS (SELECT row_id, type AS label,
             CASE WHEN listed_in IS NULL OR {_STRIP.format('listed_in')} = '' THEN 'Unknown'
                  ELSE {_STRIP.format("split_part(listed_in, ',', 1)")} END AS pg,
             coalesce({_STRIP.format("split_part(country, ',', 1)")}, 'nan') AS pc,
             coalesce(rating, 'nan') AS rt, release_year,
             coalesce(year_added::DOUBLE, (SELECT median(year_added::DOUBLE) FROM clean)) AS year_added,
             coalesce(duration_value::DOUBLE, (SELECT median(duration_value::DOUBLE) FROM clean)) AS duration_value,
             CASE WHEN director = 'Unknown' THEN 0 ELSE 1 END AS director_known
      FROM clean WHERE release_year IS NOT NULL)
SELECT row_id, label,
       CAST(dense_rank() OVER (ORDER BY coalesce(label, 'nan')) - 1 AS INTEGER) AS label_code,
       CAST(dense_rank() OVER (ORDER BY pg) - 1 AS INTEGER) AS primary_genre_enc,
       CAST(dense_rank() OVER (ORDER BY pc) - 1 AS INTEGER) AS primary_country_enc,
       CAST(dense_rank() OVER (ORDER BY rt) - 1 AS INTEGER) AS rating_enc,
       release_year, year_added, duration_value, director_known
FROM f
"""
