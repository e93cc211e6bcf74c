"""Oracle SQL (DuckDB dialect) for the data-quality, rule and maintenance jobs.

Built on the warehouse CTEs of :mod:`trilha.plans.warehouse_sql`; used as test
oracles for the DataFrame plans.
"""

from __future__ import annotations

from trilha.plans.warehouse import PAYMENT_CODES, STATUS_CODES, TRANSPORT_CODES
from trilha.plans.warehouse_sql import (
    WAREHOUSE_CTES,
    _amount_ok,
    _date_ok,
    _enum,
    _in,
    _int,
    _int_ok,
    _TIME_OK,
)

MISSING_REQUIRED_VALUES_SQL = WAREHOUSE_CTES + """
SELECT feed, column_name, rows FROM (
  SELECT 'trip' AS feed, 'nome' AS column_name, count(*) FILTER (WHERE nome IS NULL) AS rows FROM pt
  UNION ALL SELECT 'trip', 'data_inicio', count(*) FILTER (WHERE data_inicio IS NULL) FROM pt
  UNION ALL SELECT 'trip', 'data_fim', count(*) FILTER (WHERE data_fim IS NULL) FROM pt
  UNION ALL SELECT 'ticket', 'valor_passagem', count(*) FILTER (WHERE valor_passagem IS NULL) FROM pk
  UNION ALL SELECT 'leg', 'data_origem', count(*) FILTER (WHERE data_origem IS NULL) FROM pl
  UNION ALL SELECT 'leg', 'data_destino', count(*) FILTER (WHERE data_destino IS NULL) FROM pl
  UNION ALL SELECT 'leg', 'pais_origem', count(*) FILTER (WHERE pais_origem IS NULL) FROM pl
  UNION ALL SELECT 'leg', 'cidade_origem', count(*) FILTER (WHERE cidade_origem IS NULL) FROM pl
  UNION ALL SELECT 'leg', 'pais_destino', count(*) FILTER (WHERE pais_destino IS NULL) FROM pl
  UNION ALL SELECT 'leg', 'cidade_destino', count(*) FILTER (WHERE cidade_destino IS NULL) FROM pl
  UNION ALL SELECT 'payment', 'valor', count(*) FILTER (WHERE valor IS NULL) FROM pp
  UNION ALL SELECT 'payment', 'codigo_orgao_pagador', count(*) FILTER (WHERE codigo_orgao_pagador IS NULL) FROM pp
) WHERE rows > 0
"""

DUPLICATE_KEYS_SQL = WAREHOUSE_CTES + """
SELECT 'viagem' AS table_name, id_processo AS key_value, count(*) AS versions
FROM (SELECT DISTINCT * FROM pt) GROUP BY id_processo HAVING count(*) > 1
UNION ALL
SELECT 'orgao_subordinado', CAST(codigo AS VARCHAR), count(*)
FROM (SELECT DISTINCT codigo, nome, parent FROM agency_triples WHERE codigo IS NOT NULL AND nome IS NOT NULL)
GROUP BY codigo HAVING count(*) > 1
UNION ALL
SELECT 'orgao_superior', CAST(codigo AS VARCHAR), count(*)
FROM (SELECT DISTINCT codigo, nome FROM parent_pairs
      WHERE codigo IS NOT NULL AND nome IS NOT NULL AND nome <> 'Sem informação')
GROUP BY codigo HAVING count(*) > 1
"""

ORPHAN_REFERENCES_SQL = WAREHOUSE_CTES + """
SELECT 'ticket' AS feed, id_processo, count(*) AS rows FROM pk
WHERE id_processo NOT IN (SELECT id_processo FROM trips) GROUP BY id_processo
UNION ALL SELECT 'leg', id_processo, count(*) FROM pl
WHERE id_processo NOT IN (SELECT id_processo FROM trips) GROUP BY id_processo
UNION ALL SELECT 'payment', id_processo, count(*) FROM pp
WHERE id_processo NOT IN (SELECT id_processo FROM trips) GROUP BY id_processo
"""

DOMAIN_VIOLATIONS_SQL = WAREHOUSE_CTES + f"""
SELECT * FROM (
  SELECT 'trip' AS feed, 'situacao' AS column_name, situacao AS value, count(*) AS rows FROM pt
  WHERE situacao NOT IN {_in(STATUS_CODES)} GROUP BY situacao
  UNION ALL SELECT 'ticket', 'meio_transporte', meio_transporte, count(*) FROM pk
  WHERE meio_transporte NOT IN {_in(TRANSPORT_CODES)} GROUP BY meio_transporte
  UNION ALL SELECT 'leg', 'meio_transporte', meio_transporte, count(*) FROM pl
  WHERE meio_transporte NOT IN {_in(TRANSPORT_CODES)} GROUP BY meio_transporte
  UNION ALL SELECT 'payment', 'tipo_pagamento', tipo_pagamento, count(*) FROM pp
  WHERE tipo_pagamento NOT IN {_in(PAYMENT_CODES)} GROUP BY tipo_pagamento
  UNION ALL SELECT 'trip', 'justificativa_urgencia', 'too_long', count(*) FROM pt
  WHERE length(justificativa_urgencia) > 1000
  UNION ALL SELECT 'trip', 'motivo', 'too_long', count(*) FROM pt WHERE length(motivo) > 1000
) WHERE rows > 0
"""

AGENCY_KEY_PROFILE_SQL = WAREHOUSE_CTES + """
SELECT DISTINCT codigo, nome, parent AS orgao_superior, reason FROM (
  SELECT codigo, nome, parent, 'code_minus_1' AS reason FROM agency_triples WHERE codigo = -1
  UNION ALL SELECT codigo, nome, parent, 'code_minus_3' FROM agency_triples WHERE codigo = -3
  UNION ALL SELECT codigo, nome, parent, 'no_name' FROM agency_triples WHERE nome IS NULL)
"""

CLAMP_TICKET_AMOUNTS_SQL = WAREHOUSE_CTES + """
SELECT id_processo, CASE WHEN valor_passagem < 0 THEN 0.0 ELSE valor_passagem END AS valor_passagem,
       CASE WHEN taxa_servico < 0 THEN 0.0 ELSE taxa_servico END AS taxa_servico FROM pk
"""

CLAMP_PAYMENT_AMOUNTS_SQL = WAREHOUSE_CTES + """
SELECT id_processo, tipo_pagamento, CASE WHEN valor < 0 THEN 0.0 ELSE valor END AS valor FROM pp
"""

NULL_PLACE_SENTINELS_SQL = WAREHOUSE_CTES + """
SELECT id, nullif(cidade, 'Sem Informação') AS cidade, nullif(estado, 'Sem Informação') AS estado,
       nullif(pais, 'Sem Informação') AS pais FROM places
"""

APPLY_SERVICE_FEE_SQL = WAREHOUSE_CTES + """
SELECT k.viagem_id, k.valor, CASE WHEN t.urgente THEN k.valor * 10 / 100 ELSE k.taxa_servico END AS taxa_servico
FROM tickets k JOIN trips t ON t.id = k.viagem_id
"""

APPLY_SERVICE_FEE_INTEGER_PERCENT_SQL = WAREHOUSE_CTES + """
SELECT k.viagem_id, k.valor, CASE WHEN t.urgente THEN k.valor * (10 // 100) ELSE k.taxa_servico END AS taxa_servico
FROM tickets k JOIN trips t ON t.id = k.viagem_id
"""

DELETE_TRIPS_CASCADE_SQL = WAREHOUSE_CTES + """
, gone AS (SELECT id FROM trips WHERE situacao = 'NAO_REALIZADA')
SELECT 'viagem' AS table_name, count(*) AS row_count FROM trips WHERE id NOT IN (SELECT id FROM gone)
UNION ALL SELECT 'passagem', count(*) FROM tickets WHERE viagem_id NOT IN (SELECT id FROM gone)
UNION ALL SELECT 'trecho', count(*) FROM legs WHERE viagem_id NOT IN (SELECT id FROM gone)
UNION ALL SELECT 'pagamento', count(*) FROM payments WHERE viagem_id NOT IN (SELECT id FROM gone)
"""

LOAD_WAREHOUSE_SQL = WAREHOUSE_CTES + """
SELECT 'local' AS table_name, count(*) AS row_count FROM places
UNION ALL SELECT 'orgao_superior', count(*) FROM parents
UNION ALL SELECT 'orgao_subordinado', count(*) FROM agencies
UNION ALL SELECT 'cargo', count(*) FROM positions
UNION ALL SELECT 'funcao', count(*) FROM roles
UNION ALL SELECT 'servidor', count(*) FROM travellers
UNION ALL SELECT 'viagem', count(*) FROM trips
UNION ALL SELECT 'passagem', count(*) FROM tickets
UNION ALL SELECT 'trecho', count(*) FROM legs
UNION ALL SELECT 'pagamento', count(*) FROM payments
"""


def _any(*conds: str) -> str:
    return "(" + " OR ".join(conds) + ")"


def _agency(c: str) -> str:
    return f"coalesce({_int(c)} IN (-1, -3), false)"


_TRIP_AMOUNTS = ["valor_diarias", "valor_passagens", "valor_devolucao", "valor_outros_gastos"]
_PAY_CODES = ["codigo_orgao_superior", "codigo_orgao_pagador", "codigo_unidade_gestora_pagadora"]
_STATUS = "replace(replace(upper(situacao), ' ', '_'), 'Ã', 'A')"

DATA_QUALITY_SUMMARY_SQL = f"""
WITH trip_ids AS (SELECT DISTINCT id_processo FROM trip_feed),
counts AS (
  SELECT 'trip' AS feed, 'bad_date' AS rule,
         count(*) FILTER (WHERE NOT ({_date_ok('data_inicio')} AND {_date_ok('data_fim')})) AS rows FROM trip_feed
  UNION ALL SELECT 'trip', 'bad_amount',
         count(*) FILTER (WHERE NOT ({' AND '.join(_amount_ok(c) for c in _TRIP_AMOUNTS)})) FROM trip_feed
  UNION ALL SELECT 'trip', 'bad_code',
         count(*) FILTER (WHERE NOT ({_int_ok('orgao_superior')} AND {_int_ok('orgao_solicitante')})) FROM trip_feed
  UNION ALL SELECT 'trip', 'unknown_agency',
         count(*) FILTER (WHERE {_any(_agency('orgao_superior'), _agency('orgao_solicitante'))}) FROM trip_feed
  UNION ALL SELECT 'trip', 'unknown_enum',
         count(*) FILTER (WHERE {_STATUS} NOT IN {_in(STATUS_CODES)}) FROM trip_feed
  UNION ALL SELECT 'trip', 'repeated_row',
         (SELECT count(*) FROM trip_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_feed))
  UNION ALL SELECT 'ticket', 'bad_date',
         count(*) FILTER (WHERE NOT ({_date_ok('data_emissao')} AND {_TIME_OK})) FROM ticket_feed
  UNION ALL SELECT 'ticket', 'bad_amount',
         count(*) FILTER (WHERE NOT ({_amount_ok('valor_passagem')} AND {_amount_ok('taxa_servico')})) FROM ticket_feed
  UNION ALL SELECT 'ticket', 'unknown_enum',
         count(*) FILTER (WHERE {_enum('meio_transporte')} NOT IN {_in(TRANSPORT_CODES)}) FROM ticket_feed
  UNION ALL SELECT 'ticket', 'missing_trip',
         count(*) FILTER (WHERE id_processo NOT IN (SELECT id_processo FROM trip_ids)) FROM ticket_feed
  UNION ALL SELECT 'ticket', 'repeated_row',
         (SELECT count(*) FROM ticket_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_feed))
  UNION ALL SELECT 'leg', 'bad_date',
         count(*) FILTER (WHERE NOT ({_date_ok('data_origem')} AND {_date_ok('data_destino')})) FROM leg_feed
  UNION ALL SELECT 'leg', 'bad_amount', count(*) FILTER (WHERE NOT {_amount_ok('numero_diarias')}) FROM leg_feed
  UNION ALL SELECT 'leg', 'unknown_enum',
         count(*) FILTER (WHERE {_enum('meio_transporte')} NOT IN {_in(TRANSPORT_CODES)}) FROM leg_feed
  UNION ALL SELECT 'leg', 'missing_trip',
         count(*) FILTER (WHERE id_processo NOT IN (SELECT id_processo FROM trip_ids)) FROM leg_feed
  UNION ALL SELECT 'leg', 'repeated_row',
         (SELECT count(*) FROM leg_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM leg_feed))
  UNION ALL SELECT 'payment', 'bad_amount', count(*) FILTER (WHERE NOT {_amount_ok('valor')}) FROM payment_feed
  UNION ALL SELECT 'payment', 'bad_code',
         count(*) FILTER (WHERE NOT ({' AND '.join(_int_ok(c) for c in _PAY_CODES)})) FROM payment_feed
  UNION ALL SELECT 'payment', 'unknown_agency',
         count(*) FILTER (WHERE {_any(*[_agency(c) for c in _PAY_CODES])}) FROM payment_feed
  UNION ALL SELECT 'payment', 'unknown_enum',
         count(*) FILTER (WHERE {_enum('tipo_pagamento', drop_colon=True)} NOT IN {_in(PAYMENT_CODES)}) FROM payment_feed
  UNION ALL SELECT 'payment', 'missing_trip',
         count(*) FILTER (WHERE id_processo NOT IN (SELECT id_processo FROM trip_ids)) FROM payment_feed
  UNION ALL SELECT 'payment', 'repeated_row',
         (SELECT count(*) FROM payment_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_feed))
)
SELECT feed, rule, rows FROM counts WHERE rows > 0
"""
