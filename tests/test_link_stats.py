"""Volume, skew and graph reports against their SQL statements."""

import pytest

from linksign.plans import link_stats as G
from tests.conftest import tables
from tests.oracle import assert_matches

CASES = [
    (G.sign_share_by_source, G.SIGN_SHARE_BY_SOURCE_SQL),
    (G.top_negative_targets, G.TOP_NEGATIVE_TARGETS_SQL),
    (G.top_sources, G.TOP_SOURCES_SQL),
    (G.community_degree, G.COMMUNITY_DEGREE_SQL),
    (G.reciprocal_pairs, G.RECIPROCAL_PAIRS_SQL),
    (G.monthly_link_volume, G.MONTHLY_LINK_VOLUME_SQL),
    (G.repeated_link_rows, G.REPEATED_LINK_ROWS_SQL),
    (G.post_link_counts, G.POST_LINK_COUNTS_SQL),
    (G.self_links, G.SELF_LINKS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    assert_matches(job(spark, tables(scale)), sql, tables(scale))


def test_feature_drift_means_and_medians(spark):
    from linksign.plans.link_checks import CHECKED_LINKS_SQL
    from tests.oracle import duck

    d = tables("sf0.01")
    got = {(r.month, r.feature): r for r in G.feature_drift_by_month(spark, d).collect()}
    sql = "WITH " + CHECKED_LINKS_SQL + r"""
    , m AS (SELECT CAST(date_trunc('month', try_strptime(regexp_replace(post_time,
              '^(\d{4}-\d{2}-\d{2})T', '\1 '), '%Y-%m-%d %H:%M:%S')) AS DATE) AS month, features FROM valid)
    SELECT month, CAST(i AS INTEGER) AS feature, count(*) AS n, avg(features[i]) AS mean,
           list(features[i] ORDER BY features[i]) AS xs
    FROM m, range(1, 87) t(i) GROUP BY ALL"""
    want = duck(d).execute(sql).fetchall()
    assert len(got) == len(want)
    for month, feature, n, mean, xs in want:
        r = got[(month, feature)]
        assert r.n == n and abs(r.mean - mean) <= 1e-9 * max(1.0, abs(mean))
        target = max(1, -(-n // 2))
        ranks = [k + 1 for k, x in enumerate(xs) if x == r.p50]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
