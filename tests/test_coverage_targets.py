"""Dates of coverage targets, worked out by hand on made-up reports."""

from datetime import date, datetime

from epilake.plans.vaccination import target_dates

REPORTS = """COUNTRY string, ISO3 string, WHO_REGION string, DATE_UPDATED string, TOTAL_VACCINATIONS double,
PERSONS_VACCINATED_1PLUS_DOSE double, PERSONS_LAST_DOSE double, PERSONS_BOOSTER_ADD_DOSE double, ingested_at timestamp"""


def test_target_dates(spark):
    seen = datetime(2022, 1, 1)
    counts = [("2021-01-01", 5.0), ("2021-01-11", 10.0), ("2021-01-21", float("nan")), ("2021-02-01", 45.0), ("2021-03-01", 8.0)]
    reports = spark.createDataFrame([("A", "AAA", None, d, 1.0, None, n, None, seen) for d, n in counts], REPORTS)
    population = spark.createDataFrame(
        [("AAA", "A", None, 100), ("BBB", "B", "EURO", 50), ("CCC", "C", "EURO", 0)],
        "iso3 string, country string, who_region string, population long",
    )
    found = {(x.iso3, x.target): (x.reached_date, x.days_needed) for x in target_dates(reports, population).collect()}
    assert found == {
        ("AAA", 10): (date(2021, 1, 11), 10), ("AAA", 40): (date(2021, 2, 1), 31), ("AAA", 70): (None, None),
        ("BBB", 10): (None, None), ("BBB", 40): (None, None), ("BBB", 70): (None, None),
    }
