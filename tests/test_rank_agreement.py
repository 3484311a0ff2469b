"""Rank correlations of held-out movies against pandas ranks."""

import pandas as pd
import pytest

from kestrel.plans import movies


def test_rank_agreement(spark, sf0001):
    blended = movies.hybrid_genome_rerank(spark, sf0001).toPandas().round({"pred_scaled": 9, "hybrid": 9})
    _, test = movies.load_split(spark, sf0001)
    rows = blended.merge(test.toPandas(), on=["user_id", "movie_id"])
    got = {r.user_id: r for r in movies.hybrid_rank_agreement(spark, sf0001).collect()}
    want = {user: g for user, g in rows.groupby("user_id") if len(g) >= 3}
    assert set(got) == set(want) and want
    for user, g in want.items():
        assert got[user].n == len(g)
        for name, column in (("rho_prediction", "pred_scaled"), ("rho_hybrid", "hybrid")):
            if g.rating.nunique() == 1 or g[column].nunique() == 1:
                assert got[user][name] is None
            else:
                assert got[user][name] == pytest.approx(pd.Series.corr(g.rating.rank(), g[column].rank()))
