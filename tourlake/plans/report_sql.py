"""Plain SQL statements of the reports over the six tables, for DuckDB-style engines.

They state what each report returns in the simplest form (direct joins, no
pre-aggregation) and serve as independent checks of the DataFrame versions.
One-provider statements are for provider 1.
"""

ADMIN_DASHBOARD_SQL = """
SELECT 'Todos' AS nombre_empresa, count(*) AS total_servicios,
       count(CASE WHEN estado = 1 THEN 1 END) AS activos,
       count(CASE WHEN estado = 0 THEN 1 END) AS inactivos
FROM services
"""

SEARCHES_PER_DEMOGRAPHIC_SQL = """
SELECT genero, estadoCivil, intereses, count(*) AS total FROM searches GROUP BY genero, estadoCivil, intereses
"""

INTERESTS_PER_COUNTRY_SQL = """
SELECT pais, intereses, count(*) AS total FROM interests GROUP BY pais, intereses
"""

PROVIDERS_PER_COMPANY_SQL = """
SELECT nombre_empresa, count(*) AS total FROM providers GROUP BY nombre_empresa
"""

TOURIST_ROWS_SQL = "SELECT count(*) AS total FROM tourists"

TOURISTS_PER_GENDER_SQL = "SELECT genero, count(*) AS total FROM tourists GROUP BY genero"

TOP_TEN_INTERESTS_SQL = """
SELECT intereses, count(*) AS total FROM searches GROUP BY intereses
ORDER BY total DESC, intereses ASC NULLS LAST LIMIT 10
"""

TOP_FIVE_ACTIVE_PROVIDERS_SQL = """
SELECT p.nombre_empresa, count(*) AS total
FROM providers p JOIN services s ON p.id = s.idProveedor
WHERE s.estado = 1
GROUP BY p.nombre_empresa
ORDER BY total DESC, p.nombre_empresa ASC NULLS LAST LIMIT 5
"""

TOURISTS_PER_COUNTRY_SQL = "SELECT pais AS name, count(*) AS value FROM tourists GROUP BY pais"

BOOKINGS_WITH_SERVICE_NAME_SQL = """
SELECT b.id, b._idServicio, b._idTurista, b.estado, s.serviceName
FROM bookings b LEFT JOIN services s ON b._idServicio = s.serviceid
"""

ORPHAN_BOOKINGS_SQL = """
SELECT b.id, b._idServicio, b._idTurista, b.estado,
       NOT EXISTS (SELECT 1 FROM services s WHERE s.serviceid = b._idServicio) AS unknown_service,
       NOT EXISTS (SELECT 1 FROM tourists t WHERE t.idTurista = b._idTurista) AS unknown_tourist
FROM bookings b
WHERE NOT EXISTS (SELECT 1 FROM services s WHERE s.serviceid = b._idServicio)
   OR NOT EXISTS (SELECT 1 FROM tourists t WHERE t.idTurista = b._idTurista)
"""

PROVIDER_ONE_DASHBOARD_SQL = """
SELECT CASE WHEN (SELECT count(*) FROM providers WHERE idProveedor = 1) = 0 THEN 'Sin nombre'
            ELSE (SELECT min(nombre_empresa) FROM providers WHERE idProveedor = 1) END AS nombre_empresa,
       count(*) AS total_servicios,
       count(CASE WHEN estado = 1 THEN 1 END) AS activos,
       count(CASE WHEN estado = 0 THEN 1 END) AS inactivos
FROM services WHERE idProveedor = 1
"""

PROVIDER_ONE_SERVICE_COUNT_SQL = "SELECT count(*) AS total_servicios FROM services WHERE idProveedor = 1"

PROVIDER_ONE_SERVICE_LIST_SQL = "SELECT id, serviceName, estado FROM services WHERE idProveedor = 1"

PROVIDER_ONE_BOOKING_COUNT_SQL = """
SELECT count(*) AS total_reservas FROM bookings b JOIN services s ON b._idServicio = s.serviceid
WHERE s.idProveedor = 1
"""

PROVIDER_ONE_BOOKINGS_PER_SERVICE_SQL = """
SELECT s.serviceName, count(*) AS total_reservas
FROM bookings b JOIN services s ON b._idServicio = s.serviceid
WHERE s.idProveedor = 1 GROUP BY s.serviceName
ORDER BY total_reservas DESC, s.serviceName ASC NULLS LAST
"""

PROVIDER_ONE_BOOKINGS_PER_STATUS_SQL = """
SELECT b.estado, count(*) AS total
FROM bookings b JOIN services s ON b._idServicio = s.serviceid
WHERE s.idProveedor = 1 GROUP BY b.estado
"""


def _provider_one_guests(attr: str, ordered: bool = False) -> str:
    order = f" ORDER BY total DESC, t.{attr} ASC NULLS LAST" if ordered else ""
    return f"""
SELECT t.{attr}, count(*) AS total
FROM bookings b JOIN services s ON b._idServicio = s.serviceid
JOIN tourists t ON b._idTurista = t.idTurista
WHERE s.idProveedor = 1 GROUP BY t.{attr}{order}
"""


PROVIDER_ONE_BOOKINGS_PER_GENDER_SQL = _provider_one_guests("genero")
PROVIDER_ONE_BOOKINGS_PER_COUNTRY_SQL = _provider_one_guests("pais")
PROVIDER_ONE_BOOKINGS_PER_MARITAL_STATUS_SQL = _provider_one_guests("estadoCivil", ordered=True)

ALL_PROVIDER_DASHBOARDS_SQL = """
WITH ids AS (
  SELECT idProveedor FROM services WHERE idProveedor IS NOT NULL AND idProveedor <> 0
  UNION SELECT idProveedor FROM providers WHERE idProveedor IS NOT NULL AND idProveedor <> 0
), names AS (
  SELECT idProveedor, count(*) AS n, min(nombre_empresa) AS name FROM providers GROUP BY idProveedor
), counts AS (
  SELECT idProveedor, count(*) AS total_servicios,
         count(CASE WHEN estado = 1 THEN 1 END) AS activos,
         count(CASE WHEN estado = 0 THEN 1 END) AS inactivos
  FROM services GROUP BY idProveedor
)
SELECT ids.idProveedor,
       CASE WHEN names.n IS NULL THEN 'Sin nombre' ELSE names.name END AS nombre_empresa,
       coalesce(counts.total_servicios, 0) AS total_servicios,
       coalesce(counts.activos, 0) AS activos,
       coalesce(counts.inactivos, 0) AS inactivos
FROM ids LEFT JOIN names ON ids.idProveedor = names.idProveedor
LEFT JOIN counts ON ids.idProveedor = counts.idProveedor
"""

ALL_PROVIDER_BOOKING_COUNTS_SQL = """
SELECT s.idProveedor, count(b._idServicio) AS total_reservas
FROM services s LEFT JOIN bookings b ON b._idServicio = s.serviceid
WHERE s.idProveedor IS NOT NULL AND s.idProveedor <> 0
GROUP BY s.idProveedor
"""

ALL_PROVIDER_BOOKINGS_PER_SERVICE_SQL = """
SELECT s.idProveedor, s.serviceName, count(*) AS total_reservas
FROM bookings b JOIN services s ON b._idServicio = s.serviceid
WHERE s.idProveedor IS NOT NULL AND s.idProveedor <> 0
GROUP BY s.idProveedor, s.serviceName
"""

ALL_PROVIDER_BOOKINGS_PER_STATUS_SQL = """
SELECT s.idProveedor, b.estado, count(*) AS total
FROM bookings b JOIN services s ON b._idServicio = s.serviceid
WHERE s.idProveedor IS NOT NULL AND s.idProveedor <> 0
GROUP BY s.idProveedor, b.estado
"""


def _all_provider_guests(attr: str) -> str:
    return f"""
SELECT s.idProveedor, t.{attr}, count(*) AS total
FROM bookings b JOIN services s ON b._idServicio = s.serviceid
JOIN tourists t ON b._idTurista = t.idTurista
WHERE s.idProveedor IS NOT NULL AND s.idProveedor <> 0
GROUP BY s.idProveedor, t.{attr}
"""


ALL_PROVIDER_BOOKINGS_PER_GENDER_SQL = _all_provider_guests("genero")
ALL_PROVIDER_BOOKINGS_PER_COUNTRY_SQL = _all_provider_guests("pais")
ALL_PROVIDER_BOOKINGS_PER_MARITAL_STATUS_SQL = _all_provider_guests("estadoCivil")

SERVICES_AS_STORED_SQL = "SELECT id, serviceid, serviceName, idProveedor, estado FROM services"

ROUTE_PER_ENVELOPE_SQL = """
SELECT DISTINCT seq, queue,
  CASE queue WHEN 'queue_services' THEN 'services' WHEN 'queue_reservas' THEN 'bookings'
             WHEN 'queue_proveedor' THEN 'providers' WHEN 'queue_turist' THEN 'tourists'
             WHEN 'my_queue_turistxpreferences_estadocivil' THEN 'searches'
             WHEN 'my_queue_turistxpreferences' THEN 'interests' END AS target
FROM queue_messages
"""

DISTINCT_ENVELOPES_SQL = "SELECT DISTINCT seq, queue, published_at, body FROM queue_messages"
