"""Policy views on small hand-made tables, including the awkward cases."""

from __future__ import annotations

import hashlib

from custos.operators import security

CUSTOMERS = (
    "id bigint, creation_date string, customer_firstname string, customer_lastname string, "
    "country string, customer_email string, address string, gender double, age_group double"
)
POLICY = "analyst_email string, country_filter string, gdpr_filter bigint"


def sha1(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()


def customers(spark):
    # Made-up customer rows for the test.
    rows = [
        (1, "01-01-2026 10:00:00", "Ana", "Lopez", "FR", "ana@example.com", "1 Rue", 0.0, 3.0),
        (2, "01-02-2026 10:00:00", "Ben", "Smith", "USA", None, "2 Main", 1.0, 4.0),
        (3, "01-03-2026 10:00:00", "Zoë", "Ñuñez", " fr ", "zoe@example.com", "3 Calle", 1.0, 5.0),
        (4, "01-04-2026 10:00:00", "Cy", "Doe", None, "cy@example.com", "4 Elm", 1.0, 6.0),
        (4, "01-04-2026 10:00:00", "Cy", "Doe", None, "cy@example.com", "4 Elm", 1.0, 6.0),
        (5, "01-05-2026 10:00:00", "Di", "Roe", "USA", "di@example.com", "5 Oak", 0.0, 7.0),
        (5, "01-05-2026 10:00:00", "Di", "Roe", "USA", "di@example.com", "5 Oak", 0.0, 7.0),
    ]
    return spark.createDataFrame(rows, CUSTOMERS)


def view(spark, policy_rows, reader):
    # Policy rows and readers passed in by the tests are made up.
    policies = spark.createDataFrame(policy_rows, POLICY)
    out = security.gdpr_secure_view(customers(spark), policies, reader)
    return sorted(out.collect(), key=lambda r: (r.id, r.customer_firstname))


def test_clear_policy_shows_country_in_clear(spark):
    rows = view(spark, [("a@x.com", "FR", 0)], "a@x.com")
    assert [r.id for r in rows] == [1, 3]
    assert rows[1].customer_firstname == "Zoë"
    assert "address" not in rows[0].asDict()
    assert list(rows[0].asDict()) == security.VIEW_COLUMNS


def test_masking_flag_hashes_names_and_email(spark):
    rows = view(spark, [("a@x.com", "USA", 1)], "a@x.com")
    assert [r.id for r in rows] == [2, 5, 5]
    assert rows[0].customer_email is None
    assert rows[1].customer_firstname == sha1("Di")
    assert rows[1].customer_email == sha1("di@example.com")


def test_null_flag_masks(spark):
    rows = view(spark, [("a@x.com", "USA", None)], "a@x.com")
    assert rows[1].customer_lastname == sha1("Roe")


def test_duplicate_and_conflicting_rows_give_one_row_each_masked(spark):
    rows = view(spark, [("a@x.com", "USA", 0), ("a@x.com", "USA", 1), ("a@x.com", "usa ", 0)], "a@x.com")
    assert [r.id for r in rows] == [2, 5, 5]
    assert all(r.customer_firstname != "Di" for r in rows)


def test_unknown_reader_and_null_country(spark):
    assert view(spark, [("a@x.com", "FR", 0)], "nobody@x.com") == []
    assert view(spark, [("a@x.com", None, 0)], "a@x.com") == []


def test_reader_email_case_and_spaces(spark):
    rows = view(spark, [(" A@X.com ", "FR", 0)], "a@x.COM")
    assert [r.id for r in rows] == [1, 3]


MEMBERS = "member string, group_name string"


def test_group_view_follows_nested_groups_with_cycle(spark):
    members = spark.createDataFrame(
        [
            ("r@x.com", "team_a"),
            ("team_a", "team_b"),
            ("team_b", "team_a"),
            ("team_b", "ANALYST_FR"),
            ("other@x.com", "ANALYST_USA"),
        ],
        MEMBERS,
    )
    out = security.group_secure_view(customers(spark), members, "R@x.com").collect()
    assert sorted(r.id for r in out) == [1]
    flags = {(r.id, r.is_member) for r in security.membership_flags(customers(spark), members, "r@x.com").collect()}
    assert (1, True) in flags and (2, False) in flags and (4, None) in flags


def test_reader_in_no_group_sees_nothing(spark):
    members = spark.createDataFrame([("x@x.com", "account users")], MEMBERS)
    assert security.group_secure_view(customers(spark), members, "x@x.com").count() == 0


def test_policy_update_is_seen_at_next_read(spark):
    policies = spark.createDataFrame([("a@x.com", "FR", 0), ("b@x.com", "FR", 0)], POLICY)
    updated = security.update_policy(policies, "A@x.com", "USA", 1)
    rows = security.gdpr_secure_view(customers(spark), updated, "a@x.com").collect()
    assert sorted(r.id for r in rows) == [2, 5, 5]
    assert {r.analyst_email: r.country_filter for r in updated.collect()} == {"a@x.com": "USA", "b@x.com": "FR"}


def test_salted_extract_equals_broadcast_extract(spark, sf001):
    from collections import Counter

    from custos.sources.tables import read_table

    customers = read_table(spark, sf001, "customers")
    policies = read_table(spark, sf001, "analyst_permissions")
    wide = security.gdpr_secure_extract_all(customers, policies)
    salted = security.gdpr_secure_extract_all(customers, policies, broadcast_rows=1, rows_per_task=1000)
    assert "_salt" not in salted.columns
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, wide.collect()))


def written_extracts(spark, policies, out, **sizes):
    security.write_reader_extracts(customers(spark), policies, out, **sizes)
    schema = security.gdpr_secure_extract_all(customers(spark), policies).schema
    return spark.read.schema(schema).parquet(out).select(*schema.names)


def test_written_extracts_equal_the_view_of_each_reader(spark, tmp_path):
    from collections import Counter

    # Made-up readers: shared and unshared rights, several countries, no email, no customers.
    rows = [(f"r{i}@x.com", "FR", i % 2) for i in range(9)] + [(f" R{i}@x.com", "usa ", None) for i in range(5)]
    rows += [(None, "USA", 0), ("n@x.com", "PERU", 0), ("m@x.com", None, 0)]
    policies = spark.createDataFrame(rows, POLICY)
    want = Counter(map(tuple, security.gdpr_secure_extract_all(customers(spark), policies).collect()))
    assert sum(want.values()) == 9 * 2 + 5 * 3 + 3
    for i, sizes in enumerate([{}, {"rows_per_file": 1}, {"rows_per_task": 1}, {"rows_per_file": 2, "rows_per_task": 3}]):
        got = written_extracts(spark, policies, f"{tmp_path}/{i}", **sizes)
        assert Counter(map(tuple, got.collect())) == want, sizes
    folders = {p.name for p in (tmp_path / "0").iterdir() if p.is_dir()}
    assert folders == {f"analyst_email=r{i}@x.com" for i in range(9)} | {"analyst_email=__HIVE_DEFAULT_PARTITION__"}


def test_customer_validation_rules_match_python(spark):
    import datetime as dt
    import re

    from custos.operators.customers import validation_reasons

    # Made-up landed rows for the test, several deliberately malformed.
    dates = ["01-31-2026 23:59:59", "02-30-2026 10:00:00", "13-01-2026 10:00:00", "12-31-2026 24:00:00",
             "1-01-2026 10:00:00", "01-01-2026 10:00:00 ", "2026-04-11T23:59:26", "00-00-0000 00:00:00",
             "02-29-2028 00:00:00", None]
    rows = [(i, d, "fr" if i % 3 else " usa ", [0.0, 1.0, 2.0, None][i % 4], [0.0, 10.0, 4.5, 11.0, None][i % 5])
            for i, d in enumerate(dates)]
    df = spark.createDataFrame(rows, "id bigint, creation_date string, country string, gender double, age_group double")
    got = {r.id: r.reasons for r in validation_reasons(df).collect()}

    def ok_date(text):
        if text is None or not re.fullmatch(r"\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}", text):
            return False
        try:
            dt.datetime.strptime(text, "%m-%d-%Y %H:%M:%S")
            return True
        except ValueError:
            return False

    for i, d, country, gender, age in rows:
        want = []
        if age is not None and (age != int(age) or not 0 <= age <= 10):
            want.append("age_group")
        if country is None or country.strip().upper() not in ("FR", "USA", "SPAIN"):
            want.append("country")
        if not ok_date(d):
            want.append("creation_date")
        if gender is not None and gender not in (0.0, 1.0):
            want.append("gender")
        assert got[i] == want, (d, got[i], want)
