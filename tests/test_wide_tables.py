"""Test that operators avoid unnecessary per-value overhead on wide tables."""

import re
from unittest.mock import patch

from roadgrade.operators.statistics import profile_columns
from roadgrade.session import HUGE_METHOD_LIMIT_KEY, configure_huge_method_limit
from tests.support import rows


def test_huge_method_limit_is_configured_only_when_unset(spark):
    session = spark.newSession()
    session.conf.unset(HUGE_METHOD_LIMIT_KEY)
    configure_huge_method_limit(session)
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY) == "8000"
    session.conf.set(HUGE_METHOD_LIMIT_KEY, "20000")
    configure_huge_method_limit(session)
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY) == "20000"


def test_wide_table_profile_is_exact_and_codegen_stays_under_jit_limit(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    column_exprs = (
        f"nullif(repeat(string(id % {size}), 70), repeat('0', 70)) AS c{size}"
        for size in range(10, 70)
    )
    wide_df = session.range(100).selectExpr(*column_exprs)
    with patch(
        "roadgrade.operators.statistics.one_row_each", lambda profile_df, *_: profile_df
    ):
        profile_columns(wide_df).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
    expected = [
        (
            f"c{size}",
            null_count := 99 // size + 1,
            null_count / 100,
            size - 1,
            98 // size + 1,
        )
        for size in range(10, 70)
    ]
    assert rows(profile_columns(wide_df)) == expected
