"""Models of the backtest see nothing of the week that they are tested on."""

from lampwatch.plans import model_queries, queries


def test_sizes_and_baseline_follow_from_the_readings(spark, small):
    got = {(str(r.week_start), r.model): r for r in model_queries.forecast_backtest(spark, small).collect()}
    clean = queries.cleaned(spark, small).toPandas().sort_values(["device_id", "seq"])
    table = queries.future_class_target(spark, small).filter(
        "light_intensity IS NOT NULL AND intensity_rolling_mean IS NOT NULL").select("device_id", "seq").toPandas()
    clean["later"] = clean.groupby("device_id")["timestamp"].shift(-3)
    clean["future"] = clean.groupby("device_id")["class"].shift(-3)
    rows = clean.merge(table, on=["device_id", "seq"])
    rows["week"] = rows["timestamp"].dt.to_period("W").dt.start_time
    want = {}
    for week, test in rows.groupby("week"):
        n_train = int(((rows["timestamp"] < week) & (rows["later"] < week)).sum())
        if n_train:
            want[str(week.date())] = (n_train, len(test), round((test["class"] == test["future"]).mean(), 9))
    assert len(got) == 3 * len(want) > 0
    for (week, _), r in got.items():
        assert (r.n_train, r.n_test, round(r.no_change_accuracy, 9)) == want[week]
        assert 0.3 < r.accuracy <= 1
