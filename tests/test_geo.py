"""Geocoder answers, request encoding and the incident join."""

import json
from datetime import datetime


from cronica.operators import geo


def ok(lat, lng, extra=0):
    """A made-up geocoder answer for the test."""
    results = [{"geometry": {"location": {"lat": lat, "lng": lng}}}]
    results += [{"geometry": {"location": {"lat": 0.0, "lng": 0.0}}}] * extra
    return json.dumps({"status": "OK", "results": results})


def test_parse_cases(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    rows = [(1, "a", t1, 200, ok(-12.05, -77.04)), (2, "b", t1, 200, ok(-12.0, -77.0, extra=1)),
            (3, "c", t1, 200, json.dumps({"status": "ZERO_RESULTS", "results": []})),
            (4, "d", t1, 500, ok(-1.0, -1.0)), (5, "e", t1, 200, "not json"),
            (6, "f", t1, 200, json.dumps({"status": "OK", "results": []})),
            (7, "g", t1, 200, ok(1.0, 1.0)), (8, "g", t2, 200, ok(2.0, 2.0)),
            (9, "h", t1, 200, ok(3.0, 3.0)), (10, "h", t1, 200, json.dumps({"status": "OVER_QUERY_LIMIT"}))]
    df = spark.createDataFrame(rows, "request_id long, address string, requested_at timestamp, status int, body string")
    got = {r.address: (r.lat, r.lng) for r in geo.latest_answers(geo.parse_geocodes(df)).collect()}
    assert got == {"a": (-12.05, -77.04), "b": (-12.0, -77.0), "c": (None, None), "d": (None, None),
                   "e": (None, None), "f": (None, None), "g": (2.0, 2.0), "h": (None, None)}


def test_full_address_and_encoding(spark):
    df = spark.createDataFrame([(1, "Av. Unión 100", "Ate"), (2, None, "Ate"), (3, "", "Lomas"), (4, "x", None),
                                (5, "a/b~c*d+e", "Oro")], "news_id long, direccion string, distrito string")
    addressed = geo.full_addresses(df)
    assert sorted(r.direccion_completa for r in addressed.collect()) == [
        ", Lomas,Perú", "Av. Unión 100, Ate,Perú", "a/b~c*d+e, Oro,Perú"]
    requests = {r.address: r.request for r in geo.geocode_requests(addressed, "q={address}").collect()}
    assert requests["Av. Unión 100, Ate,Perú"] == "q=Av.%20Uni%C3%B3n%20100%2C%20Ate%2CPer%C3%BA"
    assert requests["a/b~c*d+e, Oro,Perú"] == "q=a/b~c%2Ad%2Be%2C%20Oro%2CPer%C3%BA"


def test_geocode_keeps_every_row(spark):
    inc = spark.createDataFrame([(1, "x", "A"), (1, "x", "A"), (2, "y", "A")],
                                "news_id long, direccion string, distrito string")
    answers = spark.createDataFrame([("x, A,Perú", 1.0, 2.0)], "address string, lat double, lng double")
    located = geo.geocode(geo.full_addresses(inc), answers)
    assert located.count() == 3
    assert geo.incident_points(located).count() == 2
    cov = geo.geocode_coverage(geo.full_addresses(inc), answers).first()
    assert (cov.n_addresses, cov.n_resolved, cov.n_rows, cov.resolved_share) == (2, 1, 3, 0.5)


def test_density_cells_follow_decimal_digits(spark):
    rows = [(1, -12.05, -77.0, "ROBO"), (1, -12.05, -77.0, "ROBO"), (2, -12.0501, -77.0, "ROBO"), (3, -12.05, -77.0, None),
            (4, None, -77.0, "ROBO"), (5, 0.29, 0.57, "ROBO")]
    located = spark.createDataFrame(rows, "news_id long, lat double, lng double, tipo_delito_norm string")
    found = {tuple(r) for r in geo.density_grid(located).collect()}
    assert found == {(-1205, -7700, "ROBO", 1), (-1206, -7700, "ROBO", 1), (-1205, -7700, None, 1), (29, 57, "ROBO", 1)}
