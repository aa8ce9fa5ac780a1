from __future__ import annotations

import datetime as dt

from wayfare.functions import char_date, nth_part, round_int, sas_date, whole_number_text


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (2.7,), (-2.5,)], "x double")
    assert [r[0] for r in df.select(round_int("x")).collect()] == [2, 4, 3, -2]


def test_whole_number_text_has_no_fraction_or_exponent(spark):
    df = spark.createDataFrame([(12345678901.0,), (None,)], "x double")
    assert [r[0] for r in df.select(whole_number_text("x")).collect()] == ["12345678901", None]


def test_day_numbers_decode_from_1960(spark):
    df = spark.createDataFrame([(20545.0,), (-1.0,), (None,)], "x double")
    assert [r[0] for r in df.select(sas_date("x")).collect()] == [dt.date(2016, 4, 1), dt.date(1959, 12, 31), None]


def test_character_dates_never_fail(spark):
    df = spark.createDataFrame([("10292016",), ("02302016",), ("D/S",), ("0",), (None,)], "x string")
    assert [r[0] for r in df.select(char_date("x", "MMddyyyy")).collect()] == [dt.date(2016, 10, 29), None, None, None, None]


def test_coordinate_parts(spark):
    df = spark.createDataFrame([("10.5, -20.25",), ("10.5",), (None,)], "c string")
    got = df.select(nth_part("c", ", ", 0), nth_part("c", ", ", 1)).collect()
    assert [tuple(r) for r in got] == [("10.5", "-20.25"), ("10.5", None), (None, None)]


def test_plans_stay_in_the_jvm_and_broadcast_code_tables(spark, data_root, capsys):
    from wayfare.plans import arrivals

    arrivals.top_countries(spark, f"{data_root}/sf0.001").explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastExchange" in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("visatype" not in line and "fltno" not in line for line in schemas)


def test_filters_reach_the_scan(spark, data_root, capsys):
    from wayfare.plans import quality

    quality.foreign_key_orphans(spark, f"{data_root}/sf0.001").explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(i94port)]" in plan


def test_airport_coordinates_follow_the_given_order(spark):
    from wayfare.plans.loads import airport_codes
    from wayfare.sources.raw import RAW_SCHEMAS

    # Made-up airfields: two values, one value, none.
    rows = [("A1", "heliport", "Pad", 5, None, None, "XX-1", None, None, None, None, c) for c in ("1.5, -2.5", "3.0", None)]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["airport_listing"])
    lat_first = [(r["latitude"], r["longitude"]) for r in airport_codes(raw).collect()]
    lon_first = [(r["latitude"], r["longitude"]) for r in airport_codes(raw, latitude_first=False).collect()]
    assert lat_first == [("1.5", "-2.5"), ("3.0", None), (None, None)]
    assert lon_first == [("-2.5", "1.5"), (None, "3.0"), (None, None)]


def test_latest_delivery_is_limited_before_its_shuffle(spark, data_root, capsys):
    from wayfare.operators.current import salted_delivery_rank
    from wayfare.plans import arrivals
    from wayfare.sources.raw import read_raw

    arrivals.arrivals_by_mode(spark, f"{data_root}/sf0.001").explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan
    # The salted ranking materialises its first stage, so its plan reads a checkpoint, not the table.
    salted_delivery_rank(read_raw(spark, f"{data_root}/sf0.001", "arrival_records")).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" not in plan
