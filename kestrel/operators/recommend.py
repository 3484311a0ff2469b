"""Recommenders over long ``(user, item, rating)`` frames, and their evaluation.

The rating matrix is never densified.  Aggregates (biases, norms, counts)
are hash aggregates with map-side combining; per-user top-N lists over the
item catalogue are computed inside tasks against a broadcast item table whose
size is checked first, so no users-by-items product is ever materialised as
rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.vectors import clip, cosine_similarity
from kestrel.operators.blockwise import entry, top_products, unit_vectors
from kestrel.operators.item_neighbours import neighbour_sums
from kestrel.operators.windows import global_row_index
from kestrel.sources.tables import stored

# Largest item table (rows) that is shipped to every task for top-N scoring.
MAX_BROADCAST_ITEMS = 2_000_000
# Raters of more items than this do not add to a table of item pairs.
MOST_PAIRED = 300
# Users whose neighbours' ratings are added up by one task; short lists become many rows there.
USERS_IN_PART = 500
# Users whose lists over the whole catalogue are made by one task.
USERS_LISTED_IN_PART = 4000


# --------------------------------------------------------------------------
# descriptive measures
# --------------------------------------------------------------------------


def matrix_density(ratings: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Users, items, ratings, possible pairs, density and sparsity."""
    agg = ratings.agg(
        F.count_distinct(user).alias("n_users"),
        F.count_distinct(item).alias("n_items"),
        F.count(F.lit(1)).alias("n_ratings"),
    )
    possible = F.col("n_users") * F.col("n_items")
    density = F.try_divide(F.col("n_ratings").cast("double"), possible.cast("double"))
    return agg.select(
        "n_users", "n_items", "n_ratings", possible.alias("possible"), density.alias("density"), (1 - density).alias("sparsity")
    )


def liked_coverage(ratings: DataFrame, threshold: float = 4.0, user="user_id", item="movie_id", rating="rating") -> DataFrame:
    liked = F.col(rating) >= threshold
    agg = ratings.agg(
        F.count_if(liked).alias("n_likes"),
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.when(liked, F.col(user))).alias("liked_users"),
        F.count_distinct(user).alias("users"),
        F.count_distinct(F.when(liked, F.col(item))).alias("liked_items"),
        F.count_distinct(item).alias("items"),
    )
    return agg.select(
        "n_likes",
        F.try_divide(F.col("n_likes").cast("double"), F.col("n")).alias("like_share"),
        F.try_divide(F.col("liked_users").cast("double"), F.col("users")).alias("user_share"),
        F.try_divide(F.col("liked_items").cast("double"), F.col("items")).alias("item_share"),
    )


def activity_percentiles(ratings: DataFrame, key: str = "user_id", accuracy: int = 100000) -> DataFrame:
    """Rows per key, then exact min and max and approximate quartiles and p95."""
    per_key = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.25, 0.5, 0.75, 0.95], accuracy)
    return per_key.agg(F.min("n").alias("min"), q.alias("_q"), F.max("n").alias("max")).select(
        "min",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])],
        "max",
    )


def prune_interactions(
    ratings: DataFrame, top_items: int, min_user: int, min_item: int, user="user_id", item="movie_id"
) -> DataFrame:
    """Keep the ``top_items`` most-rated items, then users with ``min_user`` rows
    left, then items with ``min_item`` rows left: one pass, in that order."""
    counts = ratings.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.desc("_n"), F.asc(item)).limit(top_items).select(item)
    step1 = ratings.join(top, item, "left_semi")
    active = step1.groupBy(user).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_user).select(user)
    step2 = step1.join(active, user, "left_semi")
    supported = step2.groupBy(item).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_item).select(item)
    return step2.join(supported, item, "left_semi")


def cold_start_report(train: DataFrame, test: DataFrame, user="user_id", item="movie_id") -> DataFrame:
    tu = train.select(user).distinct().withColumn("_ku", F.lit(True))
    ti = train.select(item).distinct().withColumn("_ki", F.lit(True))
    t = test.select(user, item).join(tu, user, "left").join(ti, item, "left")
    ku, ki = F.col("_ku").isNotNull(), F.col("_ki").isNotNull()
    agg = t.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(ki).alias("known_item_rows"),
        F.count_if(~ki).alias("unknown_item_rows"),
        F.count_if(ku & ki).alias("known_both_rows"),
        F.count_distinct(F.when(~ku, F.col(user))).alias("unseen_users"),
        F.count_distinct(F.when(~ki, F.col(item))).alias("unseen_items"),
    )
    return agg.select(
        "test_rows",
        "known_item_rows",
        "unknown_item_rows",
        "known_both_rows",
        F.try_divide(F.col("known_both_rows").cast("double"), F.col("test_rows")).alias("coverage"),
        "unseen_users",
        "unseen_items",
    )


# --------------------------------------------------------------------------
# bias baseline
# --------------------------------------------------------------------------


def bias_terms(train: DataFrame, user="user_id", item="movie_id", rating="rating"):
    """Global mean (one-row frame) and per-user and per-item mean ratings."""
    mu = train.agg(F.avg(rating).alias("mu"))
    user_means = train.groupBy(user).agg(F.avg(rating).alias("_user_mean"))
    item_means = train.groupBy(item).agg(F.avg(rating).alias("_item_mean"))
    return mu, user_means, item_means


def bias_baseline(
    train: DataFrame,
    pairs: DataFrame,
    lo: float | None = 0.5,
    hi: float | None = 5.0,
    user="user_id",
    item="movie_id",
    rating="rating",
    name: str = "prediction",
) -> DataFrame:
    """``mu + (user mean - mu) + (item mean - mu)``, clipped; unseen ids get zero bias.

    Adds ``mu`` and ``name`` to ``pairs``.  ``mu`` is a one-row aggregate
    joined as a broadcast scalar.
    """
    mu, um, im = bias_terms(train, user, item, rating)
    scored = pairs.crossJoin(F.broadcast(mu)).join(um, user, "left").join(im, item, "left")
    raw = (
        F.col("mu")
        + F.coalesce(F.col("_user_mean") - F.col("mu"), F.lit(0.0))
        + F.coalesce(F.col("_item_mean") - F.col("mu"), F.lit(0.0))
    )
    pred = clip(raw, lo, hi) if lo is not None else raw
    return scored.withColumn(name, pred).drop("_user_mean", "_item_mean")


def rating_errors(preds: DataFrame, actual: str = "rating", predicted: str = "prediction") -> DataFrame:
    e = F.col(actual).cast("double") - F.col(predicted).cast("double")
    return preds.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
    )


# --------------------------------------------------------------------------
# top-N over the catalogue
# --------------------------------------------------------------------------


def unseen_top_n(
    users: DataFrame,
    seen: DataFrame,
    items: DataFrame,
    n: int,
    lo: float | None = None,
    hi: float | None = None,
    user: str = "user_id",
    item: str = "movie_id",
    decimals: int = 9,
    chunk: int = MAX_BROADCAST_ITEMS,
) -> DataFrame:
    """Best ``n`` unseen items per user for an additive score.

    ``users`` holds ``(user, offset)``, ``items`` holds ``(item, item_score)``
    and the score of a pair is ``clip(offset + item_score, lo, hi)``, rounded
    to ``decimals`` so ties break the same way everywhere: by score
    descending, then item ascending.  ``seen`` lists ``(user, item)`` pairs to
    exclude.

    Each user's seen items are gathered into one array (bounded by the
    catalogue), and users are scored in Arrow batches against the item table,
    which is shipped to the tasks in chunks of at most ``chunk`` rows; the
    per-chunk winners are merged by a final per-user top-N.  No
    users-by-items rows are produced.

    All users have the items in the same order of scores, apart from ties, so
    a user's list is found among the first ``n`` items and as many more as the
    user has seen.  Clipping can tie a large part of the items; users are taken
    by the size of that part, whose smallest ids are kept as it grows.
    """
    # stored, since both are counted before they are used
    users = stored(users.select(F.col(user).cast("long").alias(user), F.col("offset").cast("double").alias("offset")), "user_offsets")
    items = stored(items.select(F.col(item).cast("long").alias(item), F.col("item_score").cast("double").alias("item_score")), "item_scores")
    seen_lists = seen.groupBy(user).agg(F.collect_list(F.col(item).cast("long")).alias("_seen"))
    batch = users.join(seen_lists, user, "left").repartition(1 + users.count() // USERS_LISTED_IN_PART, user)  # small rows here become long lists
    schema = f"{user} long, rank int, {item} long, score double"
    parts = []
    n_chunks = max(1, math.ceil(items.count() / chunk))
    for c in range(n_chunks):
        if n_chunks == 1:
            part = items
        else:
            part = items.filter(F.pmod(F.xxhash64(item), F.lit(n_chunks)) == c)
        pdf = part.toPandas().sort_values(["item_score", item], ascending=[False, True])
        ids = pdf[item].to_numpy(dtype=np.int64)
        base = pdf["item_score"].to_numpy(dtype=np.float64)
        bc = users.sparkSession.sparkContext.broadcast((ids, base))

        def score(iterator, bc=bc):
            ids_, base_ = bc.value

            def scores(places, offset):
                s = base_[places] + offset
                return np.round(s if lo is None else np.clip(s, lo, hi), decimals)

            def end_of_ties(places, offset):
                """For each user, the first place with a lower score than the given one."""
                tied, low, high = scores(places, offset), places + 1, np.full(len(places), len(ids_))
                while (low < high).any():
                    middle = (low + high) // 2
                    lower = scores(np.minimum(middle, len(ids_) - 1), offset) < tied
                    low, high = np.where(lower | (low == high), low, middle + 1), np.where(lower, middle, high)
                return high

            for frame in iterator:
                if frame.empty or not len(ids_):
                    continue
                keys, offset = frame[user].to_numpy(), frame["offset"].to_numpy()
                seen_ids = [np.zeros(0, np.int64) if s is None else np.asarray(s, np.int64) for s in frame["_seen"]]
                need = np.minimum([n + len(s) for s in seen_ids], len(ids_))
                best = end_of_ties(np.zeros(len(frame), np.int64), offset)
                reach = end_of_ties(need - 1, offset)
                smallest, taken, most = ids_[:0], 0, need.max()
                out = []
                for u in np.argsort(best, kind="stable").tolist():
                    if best[u] >= need[u]:
                        if best[u] > taken:
                            smallest, taken = np.sort(np.concatenate([smallest, ids_[taken : best[u]]]), kind="stable")[:most], best[u]
                        cand_ids = smallest[: need[u]]
                        cand_s = np.full(len(cand_ids), scores(0, offset[u]))
                    else:
                        cand_ids, cand_s = ids_[: reach[u]], scores(slice(reach[u]), offset[u])
                    unseen = ~np.isin(cand_ids, seen_ids[u])
                    cand_ids, cand_s = cand_ids[unseen], cand_s[unseen]
                    order = np.lexsort((cand_ids, -cand_s))[:n]
                    out.append((np.full(len(order), keys[u]), np.arange(1, len(order) + 1, dtype=np.int32), cand_ids[order], cand_s[order]))
                yield pd.DataFrame(dict(zip((user, "rank", item, "score"), map(np.concatenate, zip(*out)))))

        parts.append(batch.mapInPandas(score, schema))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    if n_chunks == 1:
        return merged
    w = Window.partitionBy(user).orderBy(F.desc("score"), F.asc(item))
    return merged.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def recommendations_wide(recs: DataFrame, titles: DataFrame, n: int, user="user_id", item="movie_id", title="title") -> DataFrame:
    """One row per user with ``rec_i_<item>`` and ``rec_i_<title>`` columns, padded with nulls."""
    named = recs.filter(F.col("rank") <= n).join(titles, item, "left")
    wide = named.groupBy(user).pivot("rank", list(range(1, n + 1))).agg(
        F.first(item).alias(item), F.first(title).alias(title)
    )
    cols = [F.col(user)]
    for r in range(1, n + 1):
        cols += [F.col(f"{r}_{item}").alias(f"rec_{r}_{item}"), F.col(f"{r}_{title}").alias(f"rec_{r}_{title}")]
    return wide.select(*cols)


# --------------------------------------------------------------------------
# tag vectors and profiles
# --------------------------------------------------------------------------


def tag_vectors(scores: DataFrame, item="movie_id", tag="tag", score="relevance") -> DataFrame:
    """``(item, tag, score)`` rows to one dense vector per item over the sorted
    tag list; repeated pairs are averaged and missing pairs are 0.

    The tag list is small (a vocabulary, not data) and is attached as a
    one-row broadcast; vectors are built with higher-order functions, no pivot.
    """
    cell = scores.groupBy(item, tag).agg(F.avg(F.col(score).cast("double")).alias("_v"))
    vocab = cell.agg(F.array_sort(F.collect_set(tag)).alias("_tags"))
    per_item = cell.groupBy(item).agg(F.map_from_entries(F.collect_list(F.struct(tag, "_v"))).alias("_m"))
    return per_item.crossJoin(F.broadcast(vocab)).select(
        item,
        F.transform("_tags", lambda t: F.coalesce(F.col("_m")[t], F.lit(0.0))).alias("vector"),
        F.size("_m").alias("n_tags"),
    )


def user_profiles(liked: DataFrame, vectors: DataFrame, min_liked: int, user="user_id", item="movie_id") -> DataFrame:
    """Element-wise mean of the vectors of each user's liked items, for users
    with at least ``min_liked`` liked items that have a vector.

    The mean is MLlib's ``Summarizer`` over the joined vectors: a JVM-side
    aggregate with map-side combining, so no vector is exploded into rows."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    joined = liked.select(user, item).join(vectors.select(item, "vector"), item)
    agg = joined.groupBy(user).agg(
        Summarizer.mean(array_to_vector("vector")).alias("_mean"), F.count(F.lit(1)).alias("n_liked")
    ).filter(F.col("n_liked") >= min_liked)
    return agg.select(user, vector_to_array("_mean").alias("profile"), F.col("n_liked").cast("int"))


def hybrid_rerank(preds: DataFrame, profiles: DataFrame, vectors: DataFrame, weight: float = 0.7, lo=0.5, hi=5.0,
                  user="user_id", item="movie_id", prediction="prediction") -> DataFrame:
    """``weight * scaled prediction + (1 - weight) * cosine`` with cosine clipped to
    [0, 1]; the scaled prediction alone where no cosine exists."""
    j = preds.join(vectors.select(item, "vector"), item, "left").join(profiles.select(user, "profile"), user, "left")
    scaled = (F.col(prediction) - F.lit(lo)) / F.lit(hi - lo)
    cos = clip(cosine_similarity("profile", "vector"), 0.0, 1.0)
    return j.select(
        user,
        item,
        scaled.alias("pred_scaled"),
        cos.alias("genome_cosine"),
    ).withColumn(
        "hybrid",
        F.when(F.col("genome_cosine").isNull(), F.col("pred_scaled")).otherwise(
            F.lit(weight) * F.col("pred_scaled") + F.lit(1 - weight) * F.col("genome_cosine")
        ),
    )


# --------------------------------------------------------------------------
# ranking evaluation
# --------------------------------------------------------------------------


def user_ranking_metrics(preds: DataFrame, ks, like: float = 4.0, user="user_id", item="movie_id",
                         rating="rating", prediction="prediction", decimals: int = 9) -> DataFrame:
    """Precision, recall and binary NDCG at each k of every user's held-out items.

    Items are ranked by prediction (rounded to ``decimals``) descending, then
    item id.  ``kk = min(k, items of the user)``; precision divides by ``kk``;
    users with no relevant item are left out.
    """
    w = Window.partitionBy(user).orderBy(F.desc(F.round(prediction, decimals)), F.asc(item))
    ranked = preds.select(user, item, (F.col(rating) >= like).alias("_rel"), F.row_number().over(w).alias("_pos"))
    k_values = F.explode(F.array(*[F.lit(int(k)) for k in ks]))
    per_user = ranked.groupBy(user).agg(F.count(F.lit(1)).alias("_n"), F.count_if("_rel").alias("_nrel"))
    per_user = per_user.filter(F.col("_nrel") > 0)
    gains = ranked.filter("_rel").withColumn("k", k_values).join(per_user, user)
    kk = F.least(F.col("k"), F.col("_n"))
    hits = (
        gains.filter(F.col("_pos") <= kk)
        .groupBy(user, "k")
        .agg(F.count(F.lit(1)).alias("_hits"), F.sum(1.0 / F.log2(F.col("_pos") + 1.0)).alias("_dcg"))
    )
    base = per_user.withColumn("k", k_values)
    kk2 = F.least(F.col("k"), F.col("_n"))
    ideal_n = F.least(kk2, F.col("_nrel"))
    idcg = F.aggregate(
        F.sequence(F.lit(1), ideal_n.cast("int")), F.lit(0.0), lambda acc, p: acc + 1.0 / F.log2(p + 1.0)
    )
    return base.join(hits, [user, "k"], "left").select(
        user,
        "k",
        (F.coalesce("_hits", F.lit(0)) / kk2).alias("precision"),
        (F.coalesce("_hits", F.lit(0)) / F.col("_nrel")).alias("recall"),
        (F.coalesce("_dcg", F.lit(0.0)) / idcg).alias("ndcg"),
    )


def ranking_metrics(preds: DataFrame, ks, like: float = 4.0, **columns) -> DataFrame:
    """Means of ``user_ranking_metrics`` over the users, per k."""
    means = [F.avg(m).alias(m) for m in ("precision", "recall", "ndcg")]
    return user_ranking_metrics(preds, ks, like, **columns).groupBy("k").agg(*means, F.count(F.lit(1)).alias("n_users"))


def list_diversity(recs: DataFrame, item_sets: DataFrame, user="user_id", item="movie_id", score="score") -> DataFrame:
    """Mean pairwise Jaccard distance (0 below two items) and mean score per list.

    Lists are short and bounded (top-N), so pairs are formed inside each list
    with array functions, not by a self-join."""
    from kestrel.functions.vectors import jaccard_distance

    j = recs.join(item_sets.select(item, "_set"), item, "left")
    lists = j.groupBy(user).agg(
        F.count(F.lit(1)).cast("int").alias("n_items"),
        F.avg(score).alias("mean_score"),
        F.collect_list(F.struct(F.col("rank"), F.coalesce("_set", F.array().cast("array<string>")).alias("s"))).alias("_l"),
    )
    n = F.size("_l")
    idx = F.sequence(F.lit(0), n - 1)
    pair_d = F.flatten(
        F.transform(
            idx,
            lambda a: F.transform(
                F.filter(idx, lambda b: b > a), lambda b: jaccard_distance(F.col("_l")[a]["s"], F.col("_l")[b]["s"])
            ),
        )
    )
    total = F.aggregate(pair_d, F.lit(0.0), lambda acc, x: acc + x)
    return lists.select(
        user,
        "n_items",
        F.when(n < 2, F.lit(0.0)).otherwise(total / (n * (n - 1) / 2.0)).alias("diversity"),
        "mean_score",
    )


def diversity_rerank(candidates: DataFrame, item_sets: DataFrame, n: int = 10, weight: float = 0.25,
                     user="user_id", item="movie_id", score="score") -> DataFrame:
    """Greedy rerank of each user's bounded candidate pool: repeatedly take the
    candidate maximising ``score + weight * mean Jaccard distance`` to the items
    already taken (0 for the first pick); ties go to the earlier candidate.

    The greedy loop is sequential per user, so pools are hash-partitioned by
    user, sorted by user and candidate rank, and replayed in ``mapInPandas``;
    a pool's size is bounded by the caller (candidate ``rank``).  Item sets
    become bit masks, and only distances to items taken are worked out."""
    spark = candidates.sparkSession
    vocab = sorted(r[0] for r in item_sets.select(F.explode("_set")).distinct().collect())
    words = [vocab[i : i + 62] for i in range(0, len(vocab), 62)] or [[]]
    names = [f"_mask{i}" for i in range(len(words))]

    def mask(labels):
        held = [F.when(F.array_contains("_set", g), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, g in enumerate(labels)]
        return sum(held, F.lit(0).cast("long"))

    masks = item_sets.select(item, *[mask(labels).alias(name) for labels, name in zip(words, names, strict=True)])
    pool = candidates.join(masks, item, "left").select(
        F.col(user).cast("long").alias(user), F.col("rank").cast("int").alias("rank"), F.col(item).cast("long").alias(item),
        F.col(score).cast("double").alias(score), *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in names],
    )

    def pick(items_, scores_, masks_):
        def distances(one):
            inter = np.bitwise_count(masks_ & masks_[one]).sum(axis=1, dtype=np.float64)
            union = np.bitwise_count(masks_ | masks_[one]).sum(axis=1, dtype=np.float64)
            return np.where(union == 0, 0.0, 1.0 - np.divide(inter, union, out=np.zeros_like(inter), where=union > 0))

        chosen, dist_sum = [], np.zeros(len(items_))
        free = np.ones(len(items_), dtype=bool)
        while free.any() and len(chosen) < n:
            val = scores_ + (weight * dist_sum / len(chosen) if chosen else 0.0)
            val = np.where(free, val, -np.inf)
            best = int(np.flatnonzero(val >= val.max() - 1e-12)[0])
            chosen.append(best)
            free[best] = False
            dist_sum += distances(best)
        return chosen

    def rerank(iterator):
        # rows arrive sorted by (user, rank); a user's pool may span batches,
        # so the last user of each batch is held back until its end is seen
        held = None
        for frame in iterator:
            cols = [*(frame[c].to_numpy() for c in (user, item, score)), frame[names].to_numpy()]
            if held is not None:
                cols = [np.concatenate([h, c]) for h, c in zip(held, cols)]
            users, items_, scores_, masks_ = cols
            if len(users) == 0:
                continue
            starts = np.flatnonzero(np.r_[True, users[1:] != users[:-1]])
            ends = np.r_[starts[1:], len(users)]
            out_u, out_r, out_i, out_s = [], [], [], []
            for st, en in zip(starts[:-1], ends[:-1]):
                for pos, c in enumerate(pick(items_[st:en], scores_[st:en], masks_[st:en].astype(np.uint64)), start=1):
                    out_u.append(users[st])
                    out_r.append(pos)
                    out_i.append(items_[st + c])
                    out_s.append(scores_[st + c])
            st = starts[-1]
            held = [c[st:] for c in cols]
            if out_u:
                yield pd.DataFrame({user: out_u, "rank": out_r, item: out_i, score: out_s}).astype(
                    {user: "int64", "rank": "int32", item: "int64", score: "float64"})
        if held is not None and len(held[0]):
            users, items_, scores_, masks_ = held
            chosen = pick(items_, scores_, masks_.astype(np.uint64))
            yield pd.DataFrame({user: [users[0]] * len(chosen), "rank": list(range(1, len(chosen) + 1)),
                                item: items_[chosen], score: scores_[chosen]}).astype(
                {user: "int64", "rank": "int32", item: "int64", score: "float64"})

    ordered = pool.repartition(user).sortWithinPartitions(user, "rank")
    return ordered.mapInPandas(rerank, f"{user} long, rank int, {item} long, {score} double")

# --------------------------------------------------------------------------
# matrix factorisation
# --------------------------------------------------------------------------

_INT_MAX = 2**31 - 1


def _int_id(col: str) -> Column:
    """MLlib ALS takes 32-bit ids; anything outside that range fails loudly."""
    c = F.col(col)
    return F.when(c.between(-_INT_MAX - 1, _INT_MAX), c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{col} outside the 32-bit id range: "), c.cast("string")))
    )


def fit_als(train: DataFrame, rank: int, max_iter: int, reg: float, user="user_id", item="movie_id", rating="rating",
            seed: int = 42, nonnegative: bool = False, blocks: int | None = None):
    """Explicit-feedback ALS on ``(user, item, rating)``.  Iterations are
    checkpointed to the session's checkpoint folder, which bounds lineage."""
    from pyspark.ml.recommendation import ALS

    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="_u", itemCol="_i", ratingCol="_r",
              coldStartStrategy="drop", seed=seed, nonnegative=nonnegative, checkpointInterval=5)
    if blocks:
        als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    data = train.select(_int_id(user).alias("_u"), _int_id(item).alias("_i"), F.col(rating).cast("float").alias("_r"))
    return als.fit(data)


def als_predict(model, pairs: DataFrame, user="user_id", item="movie_id", name="prediction", keep_cold: bool = False) -> DataFrame:
    """Score ``pairs``; pairs with an unseen user or item are dropped, or kept
    with a null prediction when ``keep_cold``."""
    model.setColdStartStrategy("nan" if keep_cold else "drop")
    scored = model.transform(pairs.withColumn("_u", _int_id(user)).withColumn("_i", _int_id(item)))
    pred = F.col("prediction").cast("double")
    scored = scored.withColumn("_p", F.when(~F.isnan(pred), pred)).drop("prediction", "_u", "_i")
    return scored.withColumnRenamed("_p", name)


def factor_top_n(model, seen: DataFrame, n: int, candidates: DataFrame | None = None, user="user_id", item="movie_id") -> DataFrame:
    """Best ``n`` unseen items per user by the product of their factors.

    ``candidates`` lists the items to choose from, else all fitted ones.  An
    item that nobody has rated has no factors and scores 0."""
    entries = F.transform("features", lambda value, k: entry(k, value))
    items = model.itemFactors.select(F.col("id").cast("long").alias(item), entries.alias("vector"))
    if candidates is not None:
        items = candidates.select(F.col(item).cast("long").alias(item)).distinct().join(items, item, "left")
        items = items.withColumn("vector", F.coalesce("vector", F.array().cast("array<struct<at:bigint,value:double>>")))
    seen_lists = seen.groupBy(user).agg(F.collect_list(F.col(item).cast("long")).alias("seen"))
    users = model.userFactors.select(F.col("id").cast("long").alias(user), entries.alias("vector")).join(seen_lists, user, "left")
    return top_products(users, items, n, user, item)


def regularized_biases(train: DataFrame, lam: float = 10.0, user="user_id", item="movie_id", rating="rating"):
    """Shrunk biases: ``b_i = sum(r - mu) / (n_i + lam)`` then
    ``b_u = sum(r - mu - b_i) / (n_u + lam)``."""
    mu = train.agg(F.avg(rating).alias("mu"))
    t = train.crossJoin(F.broadcast(mu))
    bi = t.groupBy(item).agg((F.sum(F.col(rating) - F.col("mu")) / (F.count(F.lit(1)) + lam)).alias("b_i"))
    bu = t.join(bi, item).groupBy(user).agg(
        (F.sum(F.col(rating) - F.col("mu") - F.col("b_i")) / (F.count(F.lit(1)) + lam)).alias("b_u")
    )
    return mu, bu, bi


def biased_factorization(train: DataFrame, pairs: DataFrame, factors: int = 20, max_iter: int = 10, reg: float = 0.1,
                         lam: float = 10.0, lo: float = 0.5, hi: float = 5.0, user="user_id", item="movie_id",
                         rating="rating") -> DataFrame:
    """``mu + b_u + b_i + p_u . q_i``, clipped: regularised biases by
    aggregation, then ALS on the residuals.  Unseen ids contribute no bias and
    no factor term."""
    mu, bu, bi = regularized_biases(train, lam, user, item, rating)
    resid = train.crossJoin(F.broadcast(mu)).join(bu, user).join(bi, item).select(
        user, item, (F.col(rating) - F.col("mu") - F.col("b_u") - F.col("b_i")).alias("_res")
    )
    model = fit_als(resid, factors, max_iter, reg, user, item, "_res")
    base = pairs.crossJoin(F.broadcast(mu)).join(bu, user, "left").join(bi, item, "left")
    scored = als_predict(model, base, user, item, "_pq", keep_cold=True)
    raw = F.col("mu") + F.coalesce("b_u", F.lit(0.0)) + F.coalesce("b_i", F.lit(0.0)) + F.coalesce("_pq", F.lit(0.0))
    return scored.withColumn("prediction", clip(raw, lo, hi)).drop("mu", "b_u", "b_i", "_pq")


# --------------------------------------------------------------------------
# neighbourhood models
# --------------------------------------------------------------------------


HOT_USER_ROWS = 5000
HOT_USER_SALTS = 32


def co_rated_pairs(ratings: DataFrame, user="user_id", item="movie_id", value="rating",
                   hot_rows: int = HOT_USER_ROWS, salts: int = HOT_USER_SALTS) -> DataFrame:
    """``(user, i, j, ri, rj)`` for every unordered item pair ``i < j`` that a
    user rated (one row per user and item expected).

    A self-join on user costs ``k_u^2 / 2`` rows for a user with ``k_u``
    ratings, all produced by the task that holds that user.  Users with more
    than ``hot_rows`` ratings are split: their left rows go to ``salts``
    groups by a hash of the item and their right rows are copied to every
    group, so a user who rated the whole catalogue is paired by ``salts``
    tasks instead of one.  Other users join unsalted."""
    base = ratings.select(user, F.col(item).alias("i"), F.col(value).cast("double").alias("ri"))
    hot = base.groupBy(user).agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") > hot_rows).select(user)
    hot_rows_df = base.join(hot, user, "left_semi")
    cold_rows = base.join(hot, user, "left_anti")
    # ordinary users: a plain self-join, which Spark may broadcast when small
    cold_pairs = cold_rows.join(
        cold_rows.select(user, F.col("i").alias("j"), F.col("ri").alias("rj")), user
    ).filter(F.col("i") < F.col("j"))
    # hot users: left rows split over salts by item, right rows copied to every salt
    left = hot_rows_df.withColumn("_salt", F.pmod(F.xxhash64("i"), F.lit(salts)))
    right = hot_rows_df.select(
        user, F.col("i").alias("j"), F.col("ri").alias("rj"), F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt")
    )
    hot_pairs = left.join(right, [user, "_salt"]).filter(F.col("i") < F.col("j"))
    cols = [user, "i", "j", "ri", "rj"]
    return cold_pairs.select(*cols).unionByName(hot_pairs.select(*cols))


def item_cosine_half(train: DataFrame, user="user_id", item="movie_id", rating="rating") -> DataFrame:
    """Cosine between items over their common raters only (the sums in the
    numerator and in both norms run over users who rated both items), one
    row per unordered pair ``i < j``.  Pairs come from ``co_rated_pairs``."""
    co = co_rated_pairs(train, user, item, rating)
    return co.groupBy("i", "j").agg(
        (F.sum(F.col("ri") * F.col("rj")) / (F.sqrt(F.sum(F.col("ri") ** 2)) * F.sqrt(F.sum(F.col("rj") ** 2)))).alias("sim")
    )


def mirror_pairs(half: DataFrame) -> DataFrame:
    """Both orientations of a symmetric ``(i, j, sim)`` table, from one pass."""
    both = F.array(F.struct(F.col("i").alias("a"), F.col("j").alias("b")), F.struct(F.col("j").alias("a"), F.col("i").alias("b")))
    return half.select(F.explode(both).alias("_p"), "sim").select(F.col("_p.a").alias("i"), F.col("_p.b").alias("j"), "sim")


def item_cosine_common(train: DataFrame, user="user_id", item="movie_id", rating="rating") -> DataFrame:
    """``item_cosine_half`` in both orientations."""
    return mirror_pairs(item_cosine_half(train, user, item, rating))


def item_knn_predict(train: DataFrame, pairs: DataFrame, k: int = 20, user="user_id", item="movie_id", rating="rating") -> DataFrame:
    """Weighted mean of the user's ratings of the ``k`` most similar items they
    rated (ties to the smaller item id).  With no neighbour, or a zero sum of
    similarities, the prediction is the training mean and ``impossible`` is
    true.  Adds ``prediction``, ``actual_k`` and ``impossible`` to ``pairs``."""
    mu = train.agg(F.avg(rating).alias("_mu"))
    agg = neighbour_sums(train, pairs, k, user, item, rating).filter("_k > 0")
    j = pairs.join(agg, [user, item], "left").crossJoin(F.broadcast(mu))
    ok = F.col("_k").isNotNull() & (F.col("_den") != 0)
    return j.select(
        *pairs.columns,
        F.when(ok, F.col("_num") / F.col("_den")).otherwise(F.col("_mu")).alias("prediction"),
        F.coalesce("_k", F.lit(0)).cast("int").alias("actual_k"),
        (~ok).alias("impossible"),
    )


def sparse_neighbours(entries: DataFrame, n: int, key: str = "user_id", index: str = "idx", value: str = "value",
                      queries: DataFrame | None = None) -> DataFrame:
    """The ``n`` most cosine-similar other keys for every key, from rows
    ``(key, index, value)`` (positive similarity only; ties to the smaller key).
    With ``queries`` only those keys get neighbours; all keys are candidates."""
    vectors = unit_vectors(entries, key, index, value)
    wanted = vectors if queries is None else vectors.join(queries.select(key).distinct(), key, "left_semi")
    wanted = wanted.withColumn("seen", F.array(key))
    return top_products(wanted, vectors.withColumnRenamed(key, "neighbour"), n, key, "neighbour", above=0.0).select(
        key, "neighbour", F.col("score").alias("sim")
    )


def user_knn_recommend(ratings: DataFrame, nn: int, n: int, user="user_id", item="movie_id", rating="rating",
                       for_users: DataFrame | None = None) -> DataFrame:
    """User-based filtering: centre ratings per user, take the ``nn`` most
    cosine-similar users, predict each unrated item the neighbours rated as
    ``user mean + sum(sim * centred) / sum(|sim|)``, and keep the top ``n``.

    Returns ``(user, rank, item, prediction)``; ties go to the smaller item.
    With ``for_users`` only those users get lists (every user can be a
    neighbour)."""
    means = ratings.groupBy(user).agg(F.avg(rating).alias("user_mean"))
    centred = ratings.join(means, user).select(user, item, (F.col(rating) - F.col("user_mean")).alias("_c"))
    neigh = sparse_neighbours(centred, nn, user, item, "_c", queries=for_users)
    # ratings travel as one list per user and neighbour; a user's own list, without ``sim``, tells what was seen
    lists = centred.groupBy(user).agg(F.collect_list(F.struct(item, "_c")).alias("_rated"))
    lists = lists.select(F.col(user).alias("neighbour"), F.col("_rated").getField(item).alias(item), F.col("_rated._c").alias("_c"))
    own = lists.withColumnRenamed("neighbour", user).withColumn("sim", F.lit(None).cast("double"))
    if for_users is not None:
        own = own.join(for_users.select(user), user, "left_semi")
    n_users = (ratings if for_users is None else for_users).select(user).distinct().count()
    parts = 1 + n_users // USERS_IN_PART
    dealt = neigh.join(lists, "neighbour").select(user, item, "_c", "sim").unionByName(own).repartition(parts, user)
    contrib = dealt.select(user, "sim", F.inline(F.arrays_zip(item, "_c"))).groupBy(user, item).agg(
        F.sum(F.col("sim") * F.col("_c")).alias("_num"), F.sum(F.abs("sim")).alias("_den"), F.bool_or(F.isnull("sim")).alias("_seen")
    )
    unseen = contrib.filter(~F.col("_seen")).join(means, user)
    pred = unseen.select(user, item, (F.col("user_mean") + F.col("_num") / F.col("_den")).alias("prediction"))
    w = Window.partitionBy(user).orderBy(F.desc(F.round("prediction", 9)), F.asc(item))
    return pred.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n).select(
        user, "rank", item, "prediction"
    )


def item_item_top_n(ratings: DataFrame, n: int, user: str = "user_id", item: str = "business_id", rating: str = "rating",
                    most_paired: int = MOST_PAIRED) -> DataFrame:
    """Best ``n`` unseen items per user by ``sum sim(b, c) r(u, b) / sum r(u, b)`` over
    the items ``b`` that the user rated, with the cosine of zero-filled rating columns.

    One row per user and item expected; only positive scores are kept, ties go
    to the smaller item.  An item's similarities are a sum over its raters.  Raters
    of up to ``most_paired`` items add to a table of item pairs, which so grows
    with the ratings.  A rater ``h`` of more items would add the square of their
    number; the score takes ``h`` as one more column instead, in which a user has
    ``sum r(u, b) a(h, b)`` and an item ``a(h, c)``, where ``a`` is a rating
    divided by the item's norm."""
    users = global_row_index(ratings.select(user).distinct(), [user], "_u")
    items = global_row_index(ratings.select(item).distinct(), [item], "_i")
    rows = stored(ratings.join(users, user).join(items, item).select("_u", "_i", F.col(rating).cast("double").alias("_r")), "item-ratings")
    norms = rows.groupBy("_i").agg(F.sqrt(F.sum(F.col("_r") * F.col("_r"))).alias("_norm"))
    sizes = rows.groupBy("_u").agg(F.count(F.lit(1)).alias("_k"), F.sum("_r").alias("_total"), F.collect_list("_i").alias("seen"))
    known = rows.filter(F.col("_r") != 0).join(norms, "_i").join(sizes.select("_u", "_k"), "_u")
    known = stored(known.select("_u", "_i", "_r", (F.col("_r") / F.col("_norm")).alias("_a"), (F.col("_k") > most_paired).alias("_many")), "item-shares")
    few, many = known.filter(~F.col("_many")), known.filter("_many")

    others = few.select("_u", F.col("_i").alias("_b"), F.col("_a").alias("_ab"))
    similar = few.join(others, "_u").groupBy("_i", "_b").agg(F.sum(F.col("_a") * F.col("_ab")).alias("_v"))
    column = -F.col("_u")  # items are numbered from 1, so columns of raters never meet theirs
    candidates = similar.select("_i", entry("_b", "_v").alias("_e")).unionByName(many.select("_i", entry(column, "_a").alias("_e")))
    candidates = candidates.groupBy("_i").agg(F.collect_list("_e").alias("vector"))

    raters = many.select("_i", column.alias("_h"), "_a")
    through = known.select("_u", "_i", "_r").join(raters, "_i").groupBy("_u", "_h").agg(F.sum(F.col("_r") * F.col("_a")).alias("_v"))
    wanted = known.select("_u", entry("_i", "_r").alias("_e")).unionByName(through.select("_u", entry("_h", "_v").alias("_e")))
    wanted = wanted.groupBy("_u").agg(F.collect_list("_e").alias("vector")).join(sizes, "_u")
    scaled = F.transform("vector", lambda e: F.struct(e["at"].alias("at"), (e["value"] / F.col("_total")).alias("value")))
    top = top_products(wanted.select("_u", scaled.alias("vector"), "seen"), candidates, n, "_u", "_i", above=0.0, rounded=False)
    return top.join(users, "_u").join(items, "_i").select(user, F.col("rank").cast("int"), item, "score")


def sparse_cosine_top_n(profiles: DataFrame, items: DataFrame, seen: DataFrame, n: int, user: str = "user_id",
                        item: str = "business_id", index: str = "idx", value: str = "value") -> DataFrame:
    """Best ``n`` unseen items per user by cosine between sparse vectors given
    as rows: ``profiles (user, index, value)`` and ``items (item, index,
    value)``.  Only positive scores are kept; ties go to the smaller item id.
    Users and items may have ids of any type; they are numbered in their order."""
    users = global_row_index(profiles.select(user).distinct(), [user], "_user")
    numbered = global_row_index(items.select(item).distinct(), [item], "_item")
    seen_lists = seen.join(numbered, item).join(users, user).groupBy("_user").agg(F.collect_list("_item").alias("seen"))
    queries = unit_vectors(profiles.join(users, user), "_user", index, value).join(seen_lists, "_user", "left")
    top = top_products(queries, unit_vectors(items.join(numbered, item), "_item", index, value), n, "_user", "_item", above=0.0)
    return top.join(users, "_user").join(numbered, "_item").select(user, "rank", item, "score")
