from paceline.llm.columns import document_key, deduplicate_by_key
from paceline.llm.storage import materialize
from tests.llm.samples import DOCUMENTS_SCHEMA
from tests.support import make_df, get_physical_plan, collect_sorted_tuples


def test_joining_deduplicated_rows_to_materialized_keys_shuffles_each_side_once(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, None)]
    keyed = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumn("key", document_key())
    keys = materialize(keyed.select("key").distinct(), "keys")
    joined = deduplicate_by_key(keyed, "key").join(keys.hint("merge"), "key")
    assert get_physical_plan(joined).count("Exchange") == 2
    assert collect_sorted_tuples(joined, "doc_id", "text") == rows[1:]
