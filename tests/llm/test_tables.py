import pytest
from pyspark.sql.functions import col

from cardscope.llm.tables import Lookup
from tests.llm.corpus import NO_BROADCAST_CONF
from tests.support import assert_same_rows, get_query_plan, settings


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_large_lookup_falls_back_to_salted_join_with_same_result(spark, how):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "id", "map(id, id) AS `odd.name`"
    )
    lookup = Lookup(
        df.filter(col("key") % 4 == 0).groupBy("key").count(), "key", uses="count"
    )
    expected = df.join(lookup.table, "key", how).drop("odd.name").collect()
    assert "Broadcast" in get_query_plan(lookup.join(df, how))
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup.join(df, how)
        assert "Broadcast" not in get_query_plan(
            joined_df
        ) and "_salt" in get_query_plan(joined_df)
        assert_same_rows(joined_df.drop("odd.name"), expected)
