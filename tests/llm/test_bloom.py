from starmill.llm.bloom import apply_bloom_filter


def test_has_no_false_negatives_and_few_false_positives_until_saturated(spark):
    df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS key")
    keys_df = df.where("id < 2000")

    def count_matches(**options):
        return (
            apply_bloom_filter(df, keys_df, "key", **options)
            .selectExpr("count_if(id < 2000)", "count(*)")
            .first()
        )

    true_positives, total_matches = count_matches()
    assert true_positives == 2000 and total_matches < 2200
    assert count_matches(max_words=2) == (2000, 20_000)
