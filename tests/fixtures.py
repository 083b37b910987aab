"""Small hand-written tables for report edge cases (names and values made up for the tests)."""

from tourlake import schemas

PROVIDERS = [(1, 1, "Sol", None), (2, 2, "Sol", None), (3, 30, "Luna", None), (4, 4, None, None)]
SERVICES = [
    (101, 11, "Spa", 1, 1), (102, 12, "Spa", 1, 0), (103, 13, "Yoga", 1, None),
    (104, 14, "Surf", 2, 1), (105, 15, "Tour", 3, 1), (106, 16, "Cena", 4, 2),
]
TOURISTS = [(21, "F", "CR", "soltero"), (22, "M", "CO", "casado"), (22, "M", "CO", "casado"), (23, None, "CR", None)]
BOOKINGS = [
    (1, 11, 21, "confirmada"), (2, 12, 22, "confirmada"), (3, 13, 23, "pendiente"), (4, 11, 99, "pendiente"),
    (5, 99, 21, "confirmada"), (6, 14, 21, "cancelada"), (7, 11, 98, "confirmada"),
]
SEARCHES = [("F", "soltero", "spa,yoga"), ("F", "soltero", "spa,yoga"), ("F", "soltero", "yoga,spa"), ("M", "casado", None)]
INTERESTS = [("CR", "spa"), ("CR", "spa"), ("CO", "spa"), (None, "surf")]

ROWS = {
    "providers": PROVIDERS, "services": SERVICES, "tourists": TOURISTS,
    "bookings": BOOKINGS, "searches": SEARCHES, "interests": INTERESTS,
}


def tables(spark, rows=None):
    rows = rows or ROWS
    return {n: spark.createDataFrame(rows.get(n, []), schemas.TABLES[n]) for n in schemas.TABLES}
