"""Trust-score arithmetic as Spark SQL expression text.

The score has four parts on a 0-10 scale:

* completeness (max 4): 4 * k / 6, where k counts six filled fields --
  beds, doctors, equipment count, specialty count, phones, email;
* verification (max 3): 3 * (0.4 website + 0.3 phone + 0.3 update date);
* consistency (max 2): 2.0, or 1.4 when the description calls the facility
  small or a clinic while it claims more than 200 beds;
* digital presence (max 1): 0.5 for followers plus 0.5 for posts.

Every part is a multiple of 1/30, so the sum is computed exactly in integer
thirtieths (``n30``) and rounded to tenths with integer division; the same
formula in SQL gives the same bits, and no floating-point rounding tie can
occur.
"""

from __future__ import annotations

from provena.functions import presence as P

# Confidence band cut-offs on the 0-10 score.
HIGH_FROM = 8.0
MODERATE_FROM = 5.0

# Fixed weights of the four parts, in percent of the total.
WEIGHTS = {"completeness": 40, "verification": 30, "consistency": 20, "digital": 10}

# Lower-cased description words that mark a facility as small.
SMALL_WORDS = ("small", "clinic")


def conflict(capacity_beds: str = "capacity_beds", description: str = "description") -> str:
    """Description says small/clinic (substring, any case) while beds exceed 200."""
    says = " OR ".join(f"contains(lower({description}), '{w}')" for w in SMALL_WORDS)
    return f"coalesce({capacity_beds} > 200 AND ({says}), false)"


def filled_count(policy: str = "filled") -> str:
    """k over the directory columns plus equipment_count and specialty_count."""
    if policy == "filled":
        tests = [
            P.not_null("capacity_beds"),
            P.not_null("number_doctors"),
            P.not_null("equipment_count"),
            P.not_null("specialty_count"),
            P.has_elements("phone_numbers"),
            P.email_filled("email"),
        ]
    elif policy == "truthy":
        tests = [
            P.nonzero("capacity_beds"),
            P.nonzero("number_doctors"),
            P.positive("equipment_count"),
            P.positive("specialty_count"),
            P.has_elements("phone_numbers"),
            P.has_text("email"),
        ]
    else:
        raise ValueError(f"unknown policy {policy!r}")
    return "CAST(" + " + ".join(P.flag(t) for t in tests) + " AS INT)"


def thirtieths(k: str, web: str, phone: str, date: str, has_conflict: str, followers: str, posts: str) -> str:
    """The exact score in 1/30 units: 20k + 36web + 27phone + 27date + 60|42 + 15foll + 15posts."""
    return (
        f"(20 * {k} + 36 * {P.flag(web)} + 27 * {P.flag(phone)} + 27 * {P.flag(date)}"
        f" + CASE WHEN {has_conflict} THEN 42 ELSE 60 END + 15 * {P.flag(followers)} + 15 * {P.flag(posts)})"
    )


def tenths(n30: str) -> str:
    """Score in tenths, rounded half up: floor((2 * n30 + 3) / 6) in integer arithmetic."""
    return f"CAST((2 * {n30} + 3) DIV 6 AS INT)"


def band(score: str) -> str:
    """HIGH from 8.0, MODERATE from 5.0, else LOW (NULL score gives NULL)."""
    return (
        f"CASE WHEN {score} >= {HIGH_FROM} THEN 'HIGH' WHEN {score} >= {MODERATE_FROM} THEN 'MODERATE'"
        f" WHEN {score} IS NOT NULL THEN 'LOW' END"
    )


def one_decimal(c: str) -> str:
    """A float score read back as double rounded to one decimal (7.9000001 -> 7.9)."""
    return f"round(CAST({c} AS DOUBLE), 1)"
