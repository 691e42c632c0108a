"""Content similarity: vocabulary, TF-IDF postings, cosine scores and
recommendations.

Titles are compared on their terms and weights rather than a dense matrix,
kept as one row per title (row_id, terms, weights) or as postings (row_id,
term, weight).  Seeds are scored where the titles lie: the work is bounded by
seeds times catalog postings, and no pair is shuffled to be scored.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe import schema as S
from reelframe.functions import genre_set, normalize_text, round_half_even, strip_ws
from reelframe.operators import close_pairs
from reelframe.operators.catalog_sql import CLEAN_CATALOG_SQL, SERVING_TABLE_SQL
from reelframe.operators.columns import content_expr
from reelframe.operators.ranking import BROADCAST_ROWS, broadcast_for, broadcast_if_small
from reelframe.operators.seed_scores import pair_scores


# ---------------------------------------------------------------------------
# Tokens and vocabulary

def content_clean_expr(description_chars: int = 200) -> Column:
    return normalize_text(content_expr(description_chars))


def _words(description_chars: int) -> Column:
    return F.split(content_clean_expr(description_chars), " ")


def term_counts(base: DataFrame, stop_words: DataFrame | None = None, description_chars: int = 200) -> DataFrame:
    """(row_id, term, tf): words of at least two characters of the
    normalised content text, stop words dropped, counted per row.

    A row's repeated words are counted where the row lies, so that no postings
    are shuffled; row_id is unique in base.  stop_words is a table of (term),
    of any length.
    """
    held = base.select(S.ID, F.filter(_words(description_chars), lambda w: F.length(w) >= 2).alias("words"))
    # As many as go when the word is removed.
    count = (F.size("words") - F.size(F.array_remove("words", F.col("term")))).cast("long")
    counts = held.select(S.ID, "words", F.explode(F.array_distinct("words")).alias("term")).select(
        S.ID, "term", count.alias("tf"))
    if stop_words is not None:
        counts = counts.join(broadcast_if_small(stop_words.select("term").distinct()), "term", "left_anti")
    return counts.select(S.ID, "term", "tf")


def build_vocabulary(counts: DataFrame, max_terms: int = 5000) -> DataFrame:
    """The max_terms terms with the largest total count (ties by term),
    ranked from 1, with total and document frequency.  A partial aggregate
    on each task collapses common terms before the shuffle."""
    stats = counts.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    top = stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_terms)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("term").asc()))
    return top.select(rank.cast("int").alias("rank"), "term", "total", "df")


def _idf(base: DataFrame, vocabulary: DataFrame) -> DataFrame:
    n_rows = base.select(F.count(F.lit(1))).scalar()
    return vocabulary.select("term", (F.log((n_rows + 1.0) / (F.col("df") + 1.0)) + 1.0).alias("idf"))


def tfidf_weights(base: DataFrame, counts: DataFrame | None, vocabulary: DataFrame,
                  description_chars: int = 200) -> DataFrame:
    """(row_id, term, weight): tf * (ln((1+N)/(1+df)) + 1), scaled to unit
    length over the row's vocabulary terms.  N counts every row of base,
    rows without tokens included.

    The vocabulary is at most max_terms rows, so it is broadcast.  Without
    counts, the words of each row of base are counted, weighted and scaled
    where the row lies.  Other counts are joined with the vocabulary, and
    shuffled by row for the norm.
    """
    if counts is None:
        return postings(title_vectors(base, vocabulary, description_chars))
    idf = _idf(base, vocabulary)
    raw = counts.join(F.broadcast(idf), "term").select(S.ID, "term", (F.col("tf") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(S.ID)))
    return raw.select(S.ID, "term", (F.col("raw") / norm).alias("weight")).filter(F.col("weight") > 0)


def title_vectors(base: DataFrame, vocabulary: DataFrame, description_chars: int = 200) -> DataFrame:
    """(row_id, terms, weights, genres): the weights of tfidf_weights as one row
    for each row of base, terms ascending, both empty for a row without any,
    and the row's distinct genres."""
    return unit_length(unscaled_vectors(base, vocabulary, description_chars))


def unscaled_vectors(base: DataFrame, vocabulary: DataFrame, description_chars: int = 200) -> DataFrame:
    """title_vectors before they are scaled to unit length: with few distinct
    values per term, these take a fraction of the disk."""
    return _vectors_in_rows(base, _idf(base, vocabulary), description_chars)


def unit_length(vectors: DataFrame) -> DataFrame:
    """unscaled_vectors with each row's weights scaled to unit length."""
    norm = F.sqrt(F.aggregate("weights", F.lit(0.0), lambda total, w: total + w * w))
    # An array, so that the norm is taken once a row and not for each weight.
    scaled = F.flatten(F.transform(F.array(norm), lambda n: F.transform("weights", lambda w: w / n)))
    return vectors.withColumn("weights", scaled)


def postings(vectors: DataFrame) -> DataFrame:
    """(row_id, term, weight) of title_vectors."""
    own = F.arrays_zip(F.col("terms").alias("term"), F.col("weights").alias("weight"))
    return vectors.select(S.ID, F.inline(own)).filter(F.col("weight") > 0)


def by_title(weights: DataFrame) -> DataFrame:
    """Postings as one row per title; title_vectors stay as they are."""
    if "terms" in weights.columns:
        return weights
    own = weights.groupBy(S.ID).agg(F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("v"))
    return own.select(S.ID, F.col("v.term").alias("terms"), F.col("v.weight").alias("weights"))


def _vectors_in_rows(base: DataFrame, idf: DataFrame, description_chars: int) -> DataFrame:
    known = idf.orderBy("term").collect()
    genres = genre_set("listed_in").alias("genres")
    if not known:
        return base.select(S.ID, F.array().cast("array<string>").alias("terms"),
                           F.array().cast("array<double>").alias("weights"), genres)
    rows = base.select(S.ID, _words(description_chars).alias("words"), genres)
    for step in (CountVectorizerModel.from_vocabulary([r.term for r in known], "words", "tf"),
                 ElementwiseProduct(scalingVec=Vectors.dense([r.idf for r in known]), inputCol="tf", outputCol="raw")):
        rows = step.transform(rows)
    # Terms are words, so none holds a space.
    terms = F.split(F.lit(" ".join(r.term for r in known)), " ")
    return rows.select(S.ID, F.unwrap_udt("raw").alias("v"), "genres").select(
        S.ID, F.transform("v.indices", lambda i: F.get(terms, i)).alias("terms"), F.col("v.values").alias("weights"), "genres")


# ---------------------------------------------------------------------------
# Seeds

def resolve_seeds(requests: DataFrame, base: DataFrame, key: str = "seed_id") -> DataFrame:
    """Each request's exact-title match in base, at the lowest row_id with
    that title; titles not in base (and null) give no row."""
    asked = broadcast_if_small(requests.select("title").distinct())
    first = base.join(asked, "title", "left_semi").groupBy("title").agg(F.min(S.ID).alias(S.ID))
    return requests.join(first, "title").select(key, *[c for c in requests.columns
                                                       if c not in (key, "title")], "title", S.ID)


def seed_cosine_scores(weights: DataFrame, seeds: DataFrame, keys=("seed_id",),
                       best: int | None = None, genres: bool = False) -> DataFrame:
    """(keys, row_id, score) for every other row sharing a term with the
    seed's row; the seed's own row is left out, identical twins kept.

    weights are postings or title_vectors; only the latter need no shuffle.
    Scores are computed once per distinct seed row and then attached to
    every request for that row.  With best, each seed keeps at least its
    `best` first rows, for a ranking that ends there.  With genres, which only
    title_vectors have, pairs also have seed_row and shared_genres, as
    genre_overlap takes them.
    """
    keys = list(keys)
    requests = seeds.select(*keys, F.col(S.ID).alias("seed_row"))
    pairs = pair_scores(by_title(weights), requests.select("seed_row").distinct(), best, genres)
    return pairs.join(broadcast_if_small(requests), "seed_row").select(
        *keys, S.ID, "score", *(["seed_row", "shared_genres"] if genres else []))


def _with_zero_candidates(scores: DataFrame, seeds: DataFrame, base: DataFrame, pool: int,
                          keys) -> DataFrame:
    """Add score-0 entries so that rows sharing no term can still fill a
    seed's pool.  Zero rows are ranked by row_id, so the pool+1 lowest ids
    of base always suffice (one of them may be the seed itself)."""
    lowest = [r[0] for r in base.select(S.ID).orderBy(S.ID).limit(pool + 1).collect()]
    if not lowest:
        return scores
    zeros = seeds.select(*keys, F.col(S.ID).alias("seed_row"),
                         F.explode(F.array(*[F.lit(x) for x in lowest])).alias(S.ID))
    zeros = zeros.filter(F.col(S.ID) != F.col("seed_row")).select(*keys, S.ID, F.lit(0.0).alias("score"))
    return (scores.unionByName(zeros).groupBy(*keys, S.ID).agg(F.sum("score").alias("score")))


def _score_order(keys) -> Window:
    # Scores rounded to 9 decimals so summation order cannot reorder ties.
    return Window.partitionBy(*keys).orderBy(round_half_even("score", 9).desc(), F.col(S.ID).asc())


def recommend_similar(weights: DataFrame, seeds: DataFrame, base: DataFrame, n: int = 8,
                      keys=("seed_id",)) -> DataFrame:
    """(keys, rank, row_id, score): the n best other rows by score, ties by
    row_id.  Each task keeps n rows per seed before the shuffle, so a seed
    never gathers all its candidates in one task."""
    keys = list(keys)
    scores = _with_zero_candidates(seed_cosine_scores(weights, seeds, keys, n), seeds, base, n, keys)
    ranked = scores.withColumn("rank", F.row_number().over(_score_order(keys)))
    return broadcast_for(seeds, n)(ranked.filter(F.col("rank") <= n).select(*keys, F.col("rank").cast("int"), S.ID, "score"))


def genre_overlap(pairs: DataFrame, base: DataFrame, keys=("seed_id",),
                  seed_row: str = "seed_row", seeds: DataFrame | None = None,
                  per_seed: int | None = None) -> DataFrame:
    """Share of the seed's distinct genres that the candidate also has:
    |S & C| / max(|S|, 1), asymmetric.

    seeds (keys, row_id), when given, supplies the seed rows directly, so the
    seed genre sets (one per seed row, shared by all its pairs) can be
    broadcast after counting only the seeds, and so can the pairs if each
    seed has at most per_seed of them.  Pairs that come with
    shared_genres, |S & C|, are not joined with their candidates."""
    keys = list(keys)
    genres = base.select(S.ID, genre_set("listed_in").alias("g"))
    rows = (seeds.select(S.ID) if seeds is not None else pairs.select(F.col(seed_row).alias(S.ID))).distinct()
    small = seeds is not None and seeds.count() <= BROADCAST_ROWS
    seed_genres = genres.join(F.broadcast(rows) if small else rows, S.ID).select(
        F.col(S.ID).alias(seed_row), F.col("g").alias("gs"))
    if small:
        seed_genres = F.broadcast(seed_genres)
    with_seed = pairs.join(seed_genres, seed_row)
    if "shared_genres" in pairs.columns:
        share = F.col("shared_genres") / F.greatest(F.size("gs"), F.lit(1))
        return with_seed.select(*[c for c in pairs.columns if c != "shared_genres"], share.alias("overlap"))
    if small and per_seed is not None:
        with_seed = broadcast_for(seeds, per_seed)(with_seed)
    with_cand = with_seed.join(genres.select(S.ID, F.col("g").alias("gc")), S.ID)
    overlap = F.size(F.array_intersect("gs", "gc")) / F.greatest(F.size("gs"), F.lit(1))
    return with_cand.select(*[c for c in pairs.columns], overlap.cast("double").alias("overlap"))


def recommend_diverse(weights: DataFrame, seeds: DataFrame, base: DataFrame, n: int = 5,
                      penalty: float = 0.02, keys=("seed_id",)) -> DataFrame:
    """(keys, rank, row_id, type, similarity, overlap): from the best 2n
    other rows, subtract `penalty` from candidates of the seed's own type,
    re-rank on the adjusted score rounded to 3 decimals (then pool rank),
    and keep n.  similarity is the unpenalised score to 3 decimals and
    overlap the genre overlap to 2."""
    keys = list(keys)
    pool = 2 * n
    scores = _with_zero_candidates(seed_cosine_scores(weights, seeds, keys, pool), seeds, base, pool, keys)
    pooled = scores.withColumn("pool_rank", F.row_number().over(_score_order(keys))).filter(
        F.col("pool_rank") <= pool)
    types = base.select(S.ID, "type")
    mark = broadcast_for(seeds, pool)
    seed_types = mark(seeds.select(*keys, F.col(S.ID).alias("seed_row"))).join(
        types.select(F.col(S.ID).alias("seed_row"), F.col("type").alias("seed_type")), "seed_row")
    pooled = mark(pooled.join(mark(seed_types), keys)).join(types, S.ID)
    same = F.col("type").eqNullSafe(F.col("seed_type"))
    adjusted = round_half_even(F.col("score") - F.when(same, F.lit(penalty)).otherwise(F.lit(0.0)), 3)
    w = Window.partitionBy(*keys).orderBy(adjusted.desc(), F.col("pool_rank").asc())
    kept = pooled.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    with_overlap = genre_overlap(kept.select(*keys, "seed_row", S.ID, "rank", "type", "score"), base, keys,
                                 seeds=seeds.select(S.ID), per_seed=n)
    return with_overlap.select(*keys, F.col("rank").cast("int"), S.ID, "type",
                               round_half_even("score", 3).alias("similarity"),
                               round_half_even("overlap", 2).alias("overlap"))


def evaluate_recommendations(recs: DataFrame, seeds: DataFrame, base: DataFrame,
                             keys=("seed_id",)) -> DataFrame:
    """Per seed: mean similarity and overlap of its list, share of the
    seed's type, and distinct types over list length."""
    keys = list(keys)
    mark = broadcast_for(seeds, 1)
    seed_types = mark(seeds.select(*keys, F.col(S.ID).alias("seed_row"))).join(
        base.select(F.col(S.ID).alias("seed_row"), F.col("type").alias("seed_type")), "seed_row")
    joined = recs.join(mark(seed_types), keys)
    return joined.groupBy(*keys).agg(
        F.avg("similarity").alias("mean_similarity"), F.avg("overlap").alias("mean_overlap"),
        F.avg(F.col("type").eqNullSafe(F.col("seed_type")).cast("double")).alias("same_type_share"),
        (F.count_distinct("type") / F.count(F.lit(1))).alias("diversity"))


def recommendation_quality(metrics: DataFrame) -> DataFrame:
    """Unweighted means over seeds."""
    return metrics.agg(F.count(F.lit(1)).alias("n_seeds"),
                       F.avg("mean_similarity").alias("avg_similarity"),
                       F.avg("mean_overlap").alias("avg_overlap"),
                       F.avg("diversity").alias("avg_diversity"))


def enrich_recommendations(recs: DataFrame, base: DataFrame, keys=("seed_id",)) -> DataFrame:
    """Attach title facts, match percent and the first two genres."""
    keys = list(keys)
    parts = F.transform(F.split("listed_in", ","), strip_ws)
    details = base.select(S.ID, "title", "type", "release_year", "director", "country",
                          F.array_join(F.slice(parts, 1, 2), ", ").alias("genre_line"))
    return recs.join(details, S.ID).select(
        *keys, "rank", S.ID, "title", "type", "release_year", "director", "country",
        round_half_even(F.col("similarity") * 100.0, 0).cast("int").alias("match_pct"), "genre_line")


# ---------------------------------------------------------------------------
# Seed selection and sampling

def row_hash(seed: int, c) -> Column:
    """Repeatable pseudo-random order key: independent of partitioning."""
    return F.xxhash64(F.lit(seed), F.col(c) if isinstance(c, str) else c)


def sample_rows(df: DataFrame, n: int = 25, seed: int = 42, cols=(S.ID, "title")) -> DataFrame:
    """Exactly min(n, N) distinct rows, chosen by a seeded hash of row_id.
    A global top-n: each task keeps n rows and one task merges them."""
    return df.orderBy(row_hash(seed, S.ID), F.col(S.ID)).limit(n).select(*cols)


def select_seeds(requests: DataFrame, catalog: DataFrame, min_found: int = 3, n: int = 5,
                 seed: int = 42) -> DataFrame:
    """(list_id, seed_rank, title, sampled) per list: the requested titles
    that exist in order of first request; with fewer than min_found, topped
    up with sampled catalog titles to n."""
    titles = catalog.filter(F.col("title").isNotNull()).select("title").distinct()
    found = (requests.join(titles, "title", "left_semi")
             .groupBy("list_id", "title").agg(F.min(F.struct("priority", "seed_id")).alias("first")))
    found = found.withColumn("seed_rank", F.row_number().over(
        Window.partitionBy("list_id").orderBy("first"))).select(
        "list_id", F.col("seed_rank").cast("int"), "title", F.lit(False).alias("sampled"))
    lists = requests.select("list_id").distinct()
    counts = lists.join(found.groupBy("list_id").agg(F.count(F.lit(1)).alias("n_found")),
                        "list_id", "left").fillna(0, ["n_found"])
    short = counts.filter(F.col("n_found") < min_found)
    # A list needs at most n sampled titles, and at most min_found - 1 of the
    # sample can collide with its found titles: a bounded global sample.
    picks = [r[0] for r in titles.orderBy(row_hash(seed, "title"), "title").limit(n + min_found).collect()]
    if not picks:
        return found
    offered = short.select("list_id", "n_found", F.posexplode(F.array(*[F.lit(t) for t in picks]))
                           .alias("pick", "title"))
    offered = offered.join(found.select("list_id", "title"), ["list_id", "title"], "left_anti")
    w = Window.partitionBy("list_id").orderBy("pick")
    topped = (offered.withColumn("k", F.row_number().over(w))
              .filter(F.col("n_found") + F.col("k") <= n)
              .select("list_id", (F.col("n_found") + F.col("k")).cast("int").alias("seed_rank"),
                      "title", F.lit(True).alias("sampled")))
    return found.unionByName(topped)


# ---------------------------------------------------------------------------
# Whole-catalog similar pairs

def similar_pairs(weights: DataFrame, min_score: float = 0.8, eps: float = 1e-9) -> DataFrame:
    """(row_a, row_b, score) for every pair of rows (row_a < row_b) whose
    cosine reaches min_score.

    weights are postings or title_vectors.  `close_pairs` finds the pairs that
    may reach min_score; only those are then scored, on their full vectors.

    Rows with identical vectors are collapsed to one representative before
    the search and expanded afterwards.
    """
    vectors = by_title(weights).filter(F.size("terms") > 0).select(S.ID, "terms", "weights")
    marked = vectors.select(S.ID, F.sha2(F.to_json(F.struct("terms", "weights")), 256).alias("fp"))
    groups = marked.groupBy("fp").agg(F.min(S.ID).alias("rep"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    # The rows of every group of copies, the representative included.
    members = marked.join(broadcast_if_small(groups.select("fp", "rep")), "fp").select(S.ID, "rep").checkpoint()
    copies = members.filter(F.col(S.ID) != F.col("rep"))
    reps = vectors.join(broadcast_if_small(copies.select(S.ID)), S.ID, "left_anti")

    found = close_pairs.candidates(reps, min_score).checkpoint()
    own = [vectors.select(F.col(S.ID).alias(x), F.col("terms").alias(f"t{x}"), F.col("weights").alias(f"w{x}")) for x in "ab"]
    paired = own[0].join(broadcast_if_small(found), "a").join(own[1].join(
        broadcast_if_small(found.select("b").distinct()), "b", "left_semi"), "b")
    # A term that b lacks has place 0, and no weight before the first.
    products = F.zip_with("ta", "wa", lambda t, w: w * F.coalesce(F.get("wb", F.array_position("tb", t) - 1), F.lit(0.0)))
    scored = paired.select("a", "b", F.aggregate(products, F.lit(0.0), lambda total, x: total + x).alias("score")).filter(
        F.col("score") >= F.lit(min_score - eps))

    # A row without copies stands for itself alone.
    for x in "ab":
        more = members.select(F.col("rep").alias(x), F.col(S.ID).alias(f"m{x}"))
        scored = scored.join(more, x, "left").withColumn(f"m{x}", F.coalesce(f"m{x}", x))
    across = scored.select(F.least("ma", "mb").alias("row_a"), F.greatest("ma", "mb").alias("row_b"), "score")
    # Copies of one vector pair with each other at their self-similarity.
    norm = F.aggregate("weights", F.lit(0.0), lambda total, w: total + w * w)
    selves = vectors.select(F.col(S.ID).alias("rep"), norm.alias("score")).filter(F.col("score") >= F.lit(min_score - eps))
    first, second = (members.select("rep", F.col(S.ID).alias(c)) for c in ("row_a", "row_b"))
    within = first.join(second, "rep").filter(F.col("row_a") < F.col("row_b")).join(selves, "rep").select("row_a", "row_b", "score")
    return across.unionByName(within)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results over the serving table, for tests.

_STRIP = "regexp_replace({0}, '^[\\t-\\r\\x{{85}}\\p{{Z}}]+|[\\t-\\r\\x{{85}}\\p{{Z}}]+$', '', 'g')"

def _postings_sql(base_sql: str) -> str:
    """CTEs srv (the base table), tf, vocab and w (unit-length weights)."""
    return f"""
srv AS ({base_sql}),
doc AS (SELECT row_id, trim(regexp_replace(lower(concat_ws(' ', listed_in, director, "cast", country,
                                                            substring(description, 1, 200))),
                                             '[^a-z0-9]+', ' ', 'g')) AS t FROM srv),
tok AS (SELECT row_id, unnest(string_split(t, ' ')) AS term FROM doc),
tf AS (SELECT row_id, term, count(*) AS tf FROM tok
       WHERE length(term) >= 2 AND term NOT IN (SELECT term FROM stop_terms WHERE term IS NOT NULL)
       GROUP BY row_id, term),
vocab AS (SELECT term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY term
          ORDER BY total DESC, term LIMIT 5000),
raw AS (SELECT row_id, term, tf * (ln((1 + (SELECT count(*) FROM srv)) / (1 + df)) + 1) AS raw
        FROM tf JOIN vocab USING (term)),
w AS MATERIALIZED (SELECT row_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_id)) AS weight
                  FROM raw)
"""


_POSTINGS_SQL = _postings_sql(SERVING_TABLE_SQL)

BUILD_VOCABULARY_SQL = f"""
WITH {_POSTINGS_SQL}
SELECT CAST(row_number() OVER (ORDER BY total DESC, term) AS INTEGER) AS rank, term, total, df FROM vocab
"""

TFIDF_WEIGHTS_SQL = f"WITH {_POSTINGS_SQL} SELECT row_id, term, weight FROM w WHERE weight > 0"

RESOLVE_SEEDS_SQL = f"""
WITH clean AS ({CLEAN_CATALOG_SQL}),
first AS (SELECT title, min(row_id) AS row_id FROM clean WHERE title IS NOT NULL GROUP BY title)
SELECT s.seed_id, s.list_id, s.title, first.row_id FROM seed_lists s JOIN first ON s.title = first.title
"""

_SEEDS_SQL = """
first AS (SELECT title, min(row_id) AS row_id FROM srv WHERE title IS NOT NULL GROUP BY title),
seeds AS MATERIALIZED (SELECT s.seed_id, first.row_id AS seed_row
                       FROM seed_lists s JOIN first ON s.title = first.title),
sv AS MATERIALIZED (SELECT seeds.seed_id, seeds.seed_row, w.term, w.weight
                    FROM seeds JOIN w ON w.row_id = seeds.seed_row),
scores AS (SELECT sv.seed_id, c.row_id, sum(sv.weight * c.weight) AS score
           FROM sv JOIN w c ON c.term = sv.term
           WHERE c.row_id <> sv.seed_row GROUP BY sv.seed_id, c.row_id)
"""

SEED_COSINE_SCORES_SQL = f"WITH {_POSTINGS_SQL}, {_SEEDS_SQL} SELECT seed_id, row_id, score FROM scores"

RECOMMEND_FOR_TITLE_SQL = f"""
WITH {_POSTINGS_SQL}, {_SEEDS_SQL},
everyone AS (SELECT seeds.seed_id, srv.row_id, coalesce(scores.score, 0) AS score
             FROM seeds JOIN srv ON srv.row_id <> seeds.seed_row
             LEFT JOIN scores ON scores.seed_id = seeds.seed_id AND scores.row_id = srv.row_id),
ranked AS (SELECT seed_id, row_id, score,
                  row_number() OVER (PARTITION BY seed_id ORDER BY round_even(score, 9) DESC, row_id) AS rank
           FROM everyone)
SELECT ranked.seed_id, CAST(ranked.rank AS INTEGER) AS rank, ranked.row_id, srv.title, srv.type, srv.listed_in,
       srv.release_year, srv.country, srv.director, round_even(ranked.score, 3) AS similarity
FROM ranked JOIN srv USING (row_id) WHERE ranked.rank <= 8
"""

GENRE_OVERLAP_SQL = f"""
WITH {_POSTINGS_SQL}, {_SEEDS_SQL},
g AS (SELECT row_id, list_distinct(list_transform(string_split(listed_in, ','), lambda x: {_STRIP.format('x')})) AS g
      FROM srv)
SELECT scores.seed_id, scores.row_id,
       len(list_intersect(gs.g, gc.g)) / greatest(len(gs.g), 1) AS overlap
FROM scores JOIN seeds USING (seed_id) JOIN g gs ON gs.row_id = seeds.seed_row JOIN g gc ON gc.row_id = scores.row_id
"""

ENRICH_RECOMMENDATIONS_SQL = f"""
WITH recs AS ({RECOMMEND_FOR_TITLE_SQL}), srv AS ({SERVING_TABLE_SQL})
SELECT recs.seed_id, recs.rank, recs.row_id, srv.title, srv.type, srv.release_year, srv.director, srv.country,
       CAST(round_even(100 * recs.similarity, 0) AS INTEGER) AS match_pct,
       array_to_string(list_slice(list_transform(string_split(srv.listed_in, ','), lambda x: {_STRIP.format('x')}), 1, 2), ', ')
         AS genre_line
FROM recs JOIN srv USING (row_id)
"""

FILLED_CLEAN_SQL = f"""
SELECT row_id, show_id, type, title, coalesce(director, 'Unknown') AS director, coalesce("cast", '') AS "cast",
       coalesce(country, 'Unknown') AS country, date_added, release_year, coalesce(rating, 'Not Rated') AS rating,
       duration, coalesce(listed_in, '') AS listed_in, coalesce(description, '') AS description
FROM ({CLEAN_CATALOG_SQL})
"""

RECOMMEND_DIVERSE_SQL = f"""
WITH {_postings_sql(FILLED_CLEAN_SQL)}, {_SEEDS_SQL},
everyone AS (SELECT seeds.seed_id, seeds.seed_row, srv.row_id, coalesce(scores.score, 0) AS score
             FROM seeds JOIN srv ON srv.row_id <> seeds.seed_row
             LEFT JOIN scores ON scores.seed_id = seeds.seed_id AND scores.row_id = srv.row_id),
pool AS (SELECT *, row_number() OVER (PARTITION BY seed_id ORDER BY round_even(score, 9) DESC, row_id)
                   AS pool_rank
         FROM everyone QUALIFY pool_rank <= 10),
typed AS (SELECT pool.*, c.type, c.listed_in AS lc, s.listed_in AS ls,
                 round_even(score - CASE WHEN c.type IS NOT DISTINCT FROM s.type THEN 0.02 ELSE 0 END, 3)
                   AS adjusted
          FROM pool JOIN srv c ON c.row_id = pool.row_id JOIN srv s ON s.row_id = pool.seed_row),
ranked AS (SELECT *, row_number() OVER (PARTITION BY seed_id ORDER BY adjusted DESC, pool_rank) AS rank
           FROM typed QUALIFY rank <= 5),
g AS (SELECT *, list_distinct(list_transform(string_split(ls, ','), lambda x: {_STRIP.format('x')})) AS gs,
             list_distinct(list_transform(string_split(lc, ','), lambda x: {_STRIP.format('x')})) AS gc
      FROM ranked)
SELECT seed_id, CAST(rank AS INTEGER) AS rank, row_id, type, round_even(score, 3) AS similarity,
       round_even(len(list_intersect(gs, gc)) / greatest(len(gs), 1), 2) AS overlap
FROM g
"""

EVALUATE_RECOMMENDATIONS_SQL = f"""
WITH recs AS ({RECOMMEND_DIVERSE_SQL}), {_postings_sql(FILLED_CLEAN_SQL)}, {_SEEDS_SQL}
SELECT recs.seed_id, avg(similarity) AS mean_similarity, avg(overlap) AS mean_overlap,
       avg(CASE WHEN recs.type IS NOT DISTINCT FROM s.type THEN 1.0 ELSE 0.0 END) AS same_type_share,
       count(DISTINCT recs.type) / count(*) AS diversity
FROM recs JOIN seeds USING (seed_id) JOIN srv s ON s.row_id = seeds.seed_row
GROUP BY recs.seed_id
"""

RECOMMENDATION_QUALITY_SQL = f"""
SELECT count(*) AS n_seeds, avg(mean_similarity) AS avg_similarity, avg(mean_overlap) AS avg_overlap,
       avg(diversity) AS avg_diversity
FROM ({EVALUATE_RECOMMENDATIONS_SQL})
"""
