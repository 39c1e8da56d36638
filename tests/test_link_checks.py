"""Parsing, validation, profiling and scaling jobs against their SQL statements."""

import pytest

from linksign.plans import link_checks as L
from tests.conftest import tables
from tests.oracle import assert_matches

CASES = [
    (L.union_link_files, L.UNION_LINK_FILES_SQL),
    (L.parse_sign, L.PARSE_SIGN_SQL),
    (L.binarize_label, L.BINARIZE_LABEL_SQL),
    (L.parse_properties, L.PARSE_PROPERTIES_SQL),
    (L.property_width_counts, L.PROPERTY_WIDTH_COUNTS_SQL),
    (L.project_examples, L.PROJECT_EXAMPLES_SQL),
    (L.invalid_link_rows, L.INVALID_LINK_ROWS_SQL),
    (L.expand_properties, L.EXPAND_PROPERTIES_SQL),
    (L.ingest_links, L.INGEST_LINKS_SQL),
    (L.dataset_shape, L.DATASET_SHAPE_SQL),
    (L.describe_by_label, L.DESCRIBE_BY_LABEL_SQL),
    (L.profile_links, L.PROFILE_LINKS_SQL),
    (L.class_balance, L.CLASS_BALANCE_SQL),
    (L.class_weights, L.CLASS_WEIGHTS_SQL),
    (L.minmax_fit, L.MINMAX_FIT_SQL),
    (L.minmax_apply, L.MINMAX_APPLY_SQL),
    (L.scaled_out_of_range, L.SCALED_OUT_OF_RANGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    assert_matches(job(spark, tables(scale)), sql, tables(scale), rel=1e-7)
