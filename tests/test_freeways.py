from datetime import datetime

from metrosense.functions.periods import Period
from metrosense.operators.filters import freeway_name_match
from metrosense.operators.freeways import peak_congestion, top_freeways, freeway_peaks

SCHEMA = ("obs_id string, freewayName string, segmentName string, publishedTime string, condition string, "
          "actualTravelTime int, averageSpeed int, congestionIndex double, "
          "geometry struct<type:string,coordinates:string>")


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_name_match_whole_words(spark):
    # Made-up freeway names: a shared first word, West against Western, an apostrophe.
    df = _rows(spark, [(f"{i}", n, "s", "2024-05-01T00:00:00", "c", 1, 1, 0.0, None) for i, n in enumerate(
        ["North Arden Fwy", "North Basin Link", "Northern Hwy", "West Gate Fwy", "Western Ring Rd", "K'wallan Link", None])])
    got = lambda key: sorted(r.freewayName for r in freeway_name_match(df, key).collect())
    assert got("North_Arden_Fwy") == ["North Arden Fwy", "North Basin Link"]
    assert got("West_Gate_Fwy") == ["West Gate Fwy"]
    assert got("K'wallan_Link") == ["K'wallan Link"]
    assert got("k") == []


def test_top_k_ties_by_name(spark):
    # Made-up freeway names and counts for the test.
    rows = []
    for name, n in [("B Fwy", 3), ("A Fwy", 3), ("C Fwy", 2), ("D Fwy", 1)]:
        rows += [(f"{name}{i}", name, "s", "2024-05-01T00:00:00", "c", 1, 1, 0.0, None) for i in range(n)]
    rows.append(("n", None, "s", "2024-05-01T00:00:00", "c", 1, 1, 0.0, None))
    got = [(r["rank"], r.freeway_key, r.doc_count) for r in top_freeways(_rows(spark, rows), 3).collect()]
    assert got == [(1, "A_Fwy", 3), (2, "B_Fwy", 3), (3, "C_Fwy", 2)]


def test_peak_ties_and_empty_period(spark):
    # Made-up observations: tied peaks, a null index, an unparseable time.
    line = ("LineString", "[[144.9, -37.8], [144.91, -37.81]]")
    rows = [("b---1", "M Fwy", "seg b", "2024-05-02T00:00:00", "c", 50, 1, 2.0, line),
            ("a---1", "M Fwy", "seg a", "2024-05-02T00:00:00", "c", 60, 1, 2.0, None),
            ("c---1", "M Fwy", "seg c", "2024-05-01T00:00:00", "c", 70, 1, 1.0, line),
            ("d---1", "M Fwy", "seg d", "2024-05-01T00:00:00", "c", 80, 1, None, line),
            ("e---1", "M Fwy", "seg e", "bad", "c", 90, 1, 9.0, line),
            ("f---1", "N Fwy", "seg f", "2024-05-03T00:00:00", "c", 10, 1, None, line)]
    df = _rows(spark, rows)
    peak = peak_congestion(df, "M Fwy", Period(2024, 5)).collect()
    assert len(peak) == 1
    p = peak[0]
    # Equal index and time: the smaller obs_id wins; its travel time, not the maximum.
    assert (p.max_congestion_index, p.obs_id, p.actual_travel_time, p.line) == (2.0, "a---1", 60, None)
    none = peak_congestion(df, "M Fwy", Period(2024, 6)).collect()[0]
    assert none.freewayName == "M Fwy" and none.max_congestion_index is None and none.obs_id is None
    all_null = peak_congestion(df, "N Fwy", Period(2024, 5)).collect()[0]
    assert all_null.max_congestion_index is None
    peaks = {r.freewayName: r for r in freeway_peaks(df, Period(2024, 5)).collect()}
    assert peaks["N Fwy"].max_congestion_index is None and peaks["M Fwy"].published_time == datetime(2024, 5, 2)


def test_many_keys_by_token_join(spark):
    from metrosense.operators.filters import freeway_name_matches
    # Made-up names and keys.
    df = _rows(spark, [(f"{i}", n, "s", "2024-05-01T00:00:00", "c", 1, 1, 0.0, None) for i, n in enumerate(
        ["North Arden Fwy", "North Basin Link", "West Gate Fwy", "Western Ring Rd", None])])
    keys = spark.createDataFrame([("North_Arden_Fwy",), ("West_Gate_Fwy",)], "freeway_key string")
    got = sorted((r.freeway_key, r.freewayName) for r in freeway_name_matches(df, keys).collect())
    assert got == [("North_Arden_Fwy", "North Arden Fwy"), ("North_Arden_Fwy", "North Basin Link"),
                   ("West_Gate_Fwy", "West Gate Fwy")]
