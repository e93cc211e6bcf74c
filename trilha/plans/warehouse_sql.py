"""Oracle SQL (DuckDB dialect) for the warehouse load and the reports.

Each constant is a complete query over the raw feed tables, registered as views
named ``trip_feed``, ``ticket_feed``, ``leg_feed`` and ``payment_feed``.  They
restate the load rules independently of the DataFrame plans and serve as test
oracles for them.
"""

from __future__ import annotations

from trilha.functions.text import ACCENTED, LIGATURES, UNACCENTED
from trilha.plans.warehouse import PAYMENT_CODES, TRANSPORT_CODES


def _fold(expr: str) -> str:
    out = f"translate({expr}, '{ACCENTED}', '{UNACCENTED}')"
    for letter, ascii_form in LIGATURES.items():
        out = f"replace({out}, '{letter}', '{ascii_form}')"
    return out


def _amount(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(,[0-9]+)?') THEN CAST(replace({c}, ',', '.') AS DOUBLE) END"


def _amount_ok(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, '-?[0-9]+(,[0-9]+)?'))"


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END")


def _date_ok(c: str) -> str:
    return f"({c} IS NULL OR {_date(c)} IS NOT NULL)"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def _int_ok(c: str) -> str:
    return f"({c} IS NULL OR {_int(c)} IS NOT NULL)"


_TIME_OK = ("(hora_emissao IS NULL OR (regexp_full_match(hora_emissao, '[0-9]{1,2}:[0-9]{1,2}') "
            "AND try_strptime(hora_emissao, '%H:%M') IS NOT NULL))")
_ISSUE_TS = ("CASE WHEN regexp_full_match(data_emissao, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
             "AND regexp_full_match(hora_emissao, '[0-9]{1,2}:[0-9]{1,2}') "
             "THEN try_strptime(data_emissao || ' ' || hora_emissao, '%d/%m/%Y %H:%M') END")


def _enum(c: str, drop_colon: bool = False) -> str:
    folded = _fold(f"upper({c})")
    if drop_colon:
        folded = f"replace({folded}, ':', '')"
    return f"replace({folded}, ' ', '_')"


def _in(values: list[str]) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


PARSED_TRIPS_SQL = f"""
SELECT id_processo, pcdp, replace(replace(upper(situacao), ' ', '_'), 'Ã', 'A') AS situacao,
       coalesce(urgente = 'SIM', false) AS urgente, justificativa_urgencia,
       {_int('orgao_superior')} AS orgao_superior, nome_orgao_superior,
       {_int('orgao_solicitante')} AS orgao_solicitante, nome_orgao_solicitante,
       cpf, nome, cargo, funcao, descricao_funcao,
       {_date('data_inicio')} AS data_inicio, {_date('data_fim')} AS data_fim, destinos, motivo,
       {_amount('valor_diarias')} AS valor_diarias, {_amount('valor_passagens')} AS valor_passagens,
       {_amount('valor_devolucao')} AS valor_devolucao, {_amount('valor_outros_gastos')} AS valor_outros_gastos
FROM trip_feed
WHERE {_date_ok('data_inicio')} AND {_date_ok('data_fim')}
  AND {_amount_ok('valor_diarias')} AND {_amount_ok('valor_passagens')}
  AND {_amount_ok('valor_devolucao')} AND {_amount_ok('valor_outros_gastos')}
  AND {_int_ok('orgao_superior')} AND {_int_ok('orgao_solicitante')}
"""

_PLACE_COLS = ", ".join(f"pais_{r}, uf_{r}, cidade_{r}" for r in
                        ("origem_ida", "destino_ida", "origem_volta", "destino_volta"))

PARSED_TICKETS_SQL = f"""
SELECT id_processo, pcdp, {_enum('meio_transporte')} AS meio_transporte, {_PLACE_COLS},
       {_amount('valor_passagem')} AS valor_passagem, {_amount('taxa_servico')} AS taxa_servico,
       {_ISSUE_TS} AS data_hora_emissao
FROM ticket_feed
WHERE {_amount_ok('valor_passagem')} AND {_amount_ok('taxa_servico')} AND {_date_ok('data_emissao')} AND {_TIME_OK}
"""

PARSED_LEGS_SQL = f"""
SELECT id_processo, pcdp, {_int('sequencia_trecho')} AS sequencia_trecho, {_date('data_origem')} AS data_origem,
       pais_origem, uf_origem, cidade_origem, {_date('data_destino')} AS data_destino,
       pais_destino, uf_destino, cidade_destino, {_enum('meio_transporte')} AS meio_transporte,
       {_amount('numero_diarias')} AS numero_diarias, coalesce(missao = 'Sim', false) AS missao
FROM leg_feed
WHERE {_int_ok('sequencia_trecho')} AND {_date_ok('data_origem')} AND {_date_ok('data_destino')}
  AND {_amount_ok('numero_diarias')}
"""

PARSED_PAYMENTS_SQL = f"""
SELECT id_processo, pcdp, {_int('codigo_orgao_superior')} AS codigo_orgao_superior, nome_orgao_superior,
       {_int('codigo_orgao_pagador')} AS codigo_orgao_pagador, nome_orgao_pagador,
       {_int('codigo_unidade_gestora_pagadora')} AS codigo_unidade_gestora_pagadora,
       nome_unidade_gestora_pagadora, {_enum('tipo_pagamento', drop_colon=True)} AS tipo_pagamento,
       {_amount('valor')} AS valor
FROM payment_feed
WHERE {_int_ok('codigo_orgao_superior')} AND {_int_ok('codigo_orgao_pagador')}
  AND {_int_ok('codigo_unidade_gestora_pagadora')} AND {_amount_ok('valor')}
"""


def _place_join(alias: str, pais: str, uf: str, cidade: str) -> str:
    return (f"LEFT JOIN places {alias} ON {alias}.pais IS NOT DISTINCT FROM {pais} "
            f"AND {alias}.estado IS NOT DISTINCT FROM {uf} AND {alias}.cidade IS NOT DISTINCT FROM {cidade}")


WAREHOUSE_CTES = f"""
WITH
pt AS ({PARSED_TRIPS_SQL}),
pk AS ({PARSED_TICKETS_SQL}),
pl AS ({PARSED_LEGS_SQL}),
pp AS ({PARSED_PAYMENTS_SQL}),
place_groups AS (
  SELECT pais_origem_ida AS pais, uf_origem_ida AS estado, cidade_origem_ida AS cidade FROM ticket_feed
  UNION ALL SELECT pais_destino_ida, uf_destino_ida, cidade_destino_ida FROM ticket_feed
  UNION ALL SELECT pais_origem_volta, uf_origem_volta, cidade_origem_volta FROM ticket_feed
  UNION ALL SELECT pais_destino_volta, uf_destino_volta, cidade_destino_volta FROM ticket_feed
  UNION ALL SELECT pais_origem, uf_origem, cidade_origem FROM leg_feed
  UNION ALL SELECT pais_destino, uf_destino, cidade_destino FROM leg_feed),
places AS (
  SELECT row_number() OVER (ORDER BY pais, estado NULLS FIRST, cidade) AS id, cidade, estado, pais
  FROM (SELECT DISTINCT pais, estado, cidade FROM place_groups WHERE pais IS NOT NULL AND cidade IS NOT NULL)),
parent_pairs AS (
  SELECT {_int('codigo_orgao_superior')} AS codigo, nome_orgao_superior AS nome FROM payment_feed
  UNION ALL SELECT {_int('orgao_superior')}, nome_orgao_superior FROM trip_feed),
parents AS (
  SELECT codigo, min(nome) AS nome FROM parent_pairs
  WHERE codigo IS NOT NULL AND nome IS NOT NULL AND nome <> 'Sem informação' GROUP BY codigo),
agency_triples AS (
  SELECT {_int('codigo_orgao_pagador')} AS codigo, nome_orgao_pagador AS nome,
         {_int('codigo_orgao_superior')} AS parent FROM payment_feed
  UNION ALL SELECT {_int('codigo_unidade_gestora_pagadora')}, nome_unidade_gestora_pagadora,
         {_int('codigo_orgao_superior')} FROM payment_feed
  UNION ALL SELECT {_int('orgao_solicitante')}, nome_orgao_solicitante, {_int('orgao_superior')} FROM trip_feed),
agencies AS (
  SELECT b.codigo, b.nome, p.codigo AS orgao_superior
  FROM (SELECT codigo, first(nome ORDER BY nome, parent NULLS FIRST) AS nome,
               first(parent ORDER BY nome, parent NULLS FIRST) AS parent
        FROM agency_triples WHERE codigo IS NOT NULL AND nome IS NOT NULL GROUP BY codigo) b
  LEFT JOIN parents p ON p.codigo = b.parent),
positions AS (
  SELECT row_number() OVER (ORDER BY orgao_id, nome) AS id, nome, orgao_id
  FROM (SELECT DISTINCT cargo AS nome, {_int('orgao_solicitante')} AS orgao_id FROM trip_feed)
  WHERE nome IS NOT NULL AND orgao_id IN (SELECT codigo FROM agencies)),
roles AS (
  SELECT row_number() OVER (ORDER BY orgao_id, nome) AS id, nome, orgao_id
  FROM (SELECT DISTINCT funcao AS nome, {_int('orgao_solicitante')} AS orgao_id FROM trip_feed)
  WHERE nome IS NOT NULL AND orgao_id IN (SELECT codigo FROM agencies)),
ptk AS (
  SELECT pt.*, c.id AS cargo_id, f.id AS funcao_id FROM pt
  LEFT JOIN positions c ON c.nome = pt.cargo AND c.orgao_id = pt.orgao_solicitante
  LEFT JOIN roles f ON f.nome = pt.funcao AND f.orgao_id = pt.orgao_solicitante),
travellers AS (
  SELECT row_number() OVER (ORDER BY nome NULLS FIRST, cpf NULLS FIRST, cargo_id NULLS FIRST,
                                     funcao_id NULLS FIRST) AS id, cpf, nome, cargo_id, funcao_id
  FROM (SELECT DISTINCT cpf, nome, cargo_id, funcao_id FROM ptk)),
trip_conflicts AS (
  SELECT id_processo FROM (SELECT DISTINCT * FROM pt) GROUP BY id_processo HAVING count(*) > 1),
trip_rows AS (
  SELECT DISTINCT * FROM ptk
  WHERE id_processo NOT IN (SELECT id_processo FROM trip_conflicts)
    AND data_inicio IS NOT NULL AND data_fim IS NOT NULL
    AND coalesce(length(justificativa_urgencia) <= 1000, true) AND coalesce(length(motivo) <= 1000, true)),
trips AS (
  SELECT row_number() OVER (ORDER BY k.id_processo) AS id, k.id_processo, k.pcdp AS numero_proposta, k.situacao,
         k.urgente, k.justificativa_urgencia, s.id AS servidor_id, k.data_inicio, k.data_fim, k.motivo
  FROM trip_rows k LEFT JOIN travellers s
    ON s.cpf IS NOT DISTINCT FROM k.cpf AND s.nome IS NOT DISTINCT FROM k.nome
   AND s.cargo_id IS NOT DISTINCT FROM k.cargo_id AND s.funcao_id IS NOT DISTINCT FROM k.funcao_id),
ticket_rows AS (
  SELECT t.id AS viagem_id, a.id AS local_origem_ida_id, b.id AS local_destino_ida_id,
         c.id AS local_origem_volta_id, d.id AS local_destino_volta_id, x.meio_transporte,
         x.valor_passagem AS valor, x.taxa_servico, x.data_hora_emissao
  FROM pk x JOIN trips t ON t.id_processo = x.id_processo
  {_place_join('a', 'x.pais_origem_ida', 'x.uf_origem_ida', 'x.cidade_origem_ida')}
  {_place_join('b', 'x.pais_destino_ida', 'x.uf_destino_ida', 'x.cidade_destino_ida')}
  {_place_join('c', 'x.pais_origem_volta', 'x.uf_origem_volta', 'x.cidade_origem_volta')}
  {_place_join('d', 'x.pais_destino_volta', 'x.uf_destino_volta', 'x.cidade_destino_volta')}
  WHERE x.valor_passagem IS NOT NULL AND x.meio_transporte IN {_in(TRANSPORT_CODES)}),
tickets AS (
  SELECT row_number() OVER (ORDER BY viagem_id NULLS FIRST, local_origem_ida_id NULLS FIRST,
           local_destino_ida_id NULLS FIRST, local_origem_volta_id NULLS FIRST, local_destino_volta_id NULLS FIRST,
           meio_transporte NULLS FIRST, valor NULLS FIRST, taxa_servico NULLS FIRST,
           data_hora_emissao NULLS FIRST) AS id, * FROM ticket_rows),
leg_rows AS (
  SELECT t.id AS viagem_id, a.id AS local_origem_id, b.id AS local_destino_id, x.data_origem, x.data_destino,
         x.meio_transporte, x.numero_diarias, x.missao
  FROM pl x JOIN trips t ON t.id_processo = x.id_processo
  {_place_join('a', 'x.pais_origem', 'x.uf_origem', 'x.cidade_origem')}
  {_place_join('b', 'x.pais_destino', 'x.uf_destino', 'x.cidade_destino')}
  WHERE a.id IS NOT NULL AND b.id IS NOT NULL AND x.data_origem IS NOT NULL AND x.data_destino IS NOT NULL
    AND x.meio_transporte IN {_in(TRANSPORT_CODES)}),
legs AS (
  SELECT row_number() OVER (ORDER BY viagem_id NULLS FIRST, local_origem_id NULLS FIRST,
           local_destino_id NULLS FIRST, data_origem NULLS FIRST, data_destino NULLS FIRST,
           meio_transporte NULLS FIRST, numero_diarias NULLS FIRST, missao NULLS FIRST) AS id, * FROM leg_rows),
payment_rows AS (
  SELECT t.id AS viagem_id, x.codigo_orgao_pagador AS orgao_pagador_id, x.tipo_pagamento, x.valor
  FROM pp x JOIN trips t ON t.id_processo = x.id_processo
  WHERE x.codigo_orgao_pagador IN (SELECT codigo FROM agencies) AND x.valor IS NOT NULL
    AND (x.tipo_pagamento IS NULL OR x.tipo_pagamento IN {_in(PAYMENT_CODES)})),
payments AS (
  SELECT row_number() OVER (ORDER BY viagem_id NULLS FIRST, orgao_pagador_id NULLS FIRST,
           tipo_pagamento NULLS FIRST, valor NULLS FIRST) AS id, * FROM payment_rows),
ticket_counts AS (SELECT viagem_id, count(*) AS tickets FROM tickets GROUP BY viagem_id)
"""

PLACES_SQL = WAREHOUSE_CTES + "SELECT id, cidade, estado, pais FROM places"
PARENT_AGENCIES_SQL = WAREHOUSE_CTES + "SELECT codigo, nome FROM parents"
AGENCIES_SQL = WAREHOUSE_CTES + "SELECT codigo, nome, orgao_superior FROM agencies"
POSITIONS_SQL = WAREHOUSE_CTES + "SELECT id, nome, orgao_id FROM positions"
ROLES_SQL = WAREHOUSE_CTES + "SELECT id, nome, orgao_id FROM roles"
TRAVELLERS_SQL = WAREHOUSE_CTES + "SELECT id, cpf, nome, cargo_id, funcao_id FROM travellers"
TRIPS_SQL = WAREHOUSE_CTES + "SELECT * FROM trips"
TICKETS_SQL = WAREHOUSE_CTES + "SELECT * FROM tickets"
LEGS_SQL = WAREHOUSE_CTES + "SELECT * FROM legs"
PAYMENTS_SQL = WAREHOUSE_CTES + "SELECT * FROM payments"

_MONEY = "CAST(round(sum(CAST(p.valor AS DECIMAL(38,10))), 2) AS DECIMAL(38,2))"

TOP_SPENDING_AGENCIES_SQL = WAREHOUSE_CTES + f"""
SELECT upper(a.nome) AS orgao, {_MONEY} AS gasto_total
FROM payments p JOIN agencies a ON a.codigo = p.orgao_pagador_id JOIN trips t ON t.id = p.viagem_id
JOIN tickets k ON k.viagem_id = t.id
GROUP BY a.nome HAVING {_MONEY} > 0 ORDER BY gasto_total DESC, a.nome LIMIT 10
"""

TOP_SPENDING_AGENCIES_INTENDED_SQL = WAREHOUSE_CTES + f"""
SELECT upper(a.nome) AS orgao, {_MONEY} AS gasto_total
FROM payments p JOIN agencies a ON a.codigo = p.orgao_pagador_id JOIN trips t ON t.id = p.viagem_id
GROUP BY a.nome HAVING {_MONEY} > 0 ORDER BY gasto_total DESC, a.nome LIMIT 10
"""

TOP_URGENT_AGENCIES_SQL = WAREHOUSE_CTES + """
SELECT upper(a.nome) AS orgao, count(*) AS total_urgencias
FROM payments p JOIN agencies a ON a.codigo = p.orgao_pagador_id JOIN trips t ON t.id = p.viagem_id
WHERE t.urgente GROUP BY a.nome ORDER BY total_urgencias DESC, a.nome LIMIT 10
"""

TOP_URGENT_AGENCIES_INTENDED_SQL = WAREHOUSE_CTES + """
SELECT upper(a.nome) AS orgao, count(DISTINCT k.id) AS total_urgencias
FROM payments p JOIN agencies a ON a.codigo = p.orgao_pagador_id JOIN trips t ON t.id = p.viagem_id
JOIN tickets k ON k.viagem_id = t.id
WHERE t.urgente GROUP BY a.nome ORDER BY total_urgencias DESC, a.nome LIMIT 10
"""

TOP_TRAVELLERS_SQL = WAREHOUSE_CTES + """
SELECT s.nome, upper(a.nome) AS orgao, count(*) AS qtd_viagens
FROM trips t JOIN tickets k ON k.viagem_id = t.id JOIN travellers s ON s.id = t.servidor_id
JOIN positions c ON c.id = s.cargo_id JOIN agencies a ON a.codigo = c.orgao_id
GROUP BY s.nome, a.nome ORDER BY qtd_viagens DESC, s.nome, a.nome LIMIT 10
"""

TOP_TRAVELLERS_INTENDED_SQL = WAREHOUSE_CTES + """
SELECT s.nome, s.cpf, upper(min(a.nome)) AS orgao, count(DISTINCT t.id) AS qtd_viagens
FROM trips t JOIN travellers s ON s.id = t.servidor_id
LEFT JOIN positions c ON c.id = s.cargo_id LEFT JOIN agencies a ON a.codigo = c.orgao_id
GROUP BY s.nome, s.cpf, c.orgao_id
ORDER BY qtd_viagens DESC, s.nome NULLS FIRST, s.cpf NULLS FIRST, c.orgao_id NULLS FIRST LIMIT 10
"""

TOP_DESTINATIONS_SQL = WAREHOUSE_CTES + """
SELECT coalesce(l.cidade, '') || ' - ' || coalesce(l.estado, '') || ' - ' || coalesce(l.pais, '') AS destino,
       count(*) AS quantidade
FROM (SELECT local_destino_ida_id AS place FROM tickets UNION ALL SELECT local_destino_volta_id FROM tickets) d
JOIN places l ON l.id = d.place
WHERE l.cidade IS NOT NULL AND l.cidade <> 'Sem Informação'
GROUP BY destino ORDER BY quantidade DESC, destino LIMIT 10
"""

_SP = "cidade = 'São Paulo' AND estado = 'SP' AND pais = 'Brasil'"
_MEAN = "CAST(round(sum(CAST(k.valor AS DECIMAL(38,10))) / count(k.valor), 2) AS DECIMAL(38,2))"

AVERAGE_FARE_FROM_PLACE_SQL = WAREHOUSE_CTES + f"""
SELECT {_MEAN} AS media FROM tickets k WHERE k.local_origem_ida_id IN (SELECT id FROM places WHERE {_SP})
"""

AVERAGE_FARE_TO_PLACE_SQL = WAREHOUSE_CTES + f"""
SELECT {_MEAN} AS media FROM tickets k
WHERE k.local_destino_ida_id IN (SELECT id FROM places WHERE {_SP})
   OR k.local_destino_volta_id IN (SELECT id FROM places WHERE {_SP})
"""


def _label(alias: str) -> str:
    return (f"coalesce({alias}.cidade, '') || ' - ' || coalesce({alias}.estado, '') || ' - ' "
            f"|| coalesce({alias}.pais, '')")


TRIP_DETAILS_SQL = WAREHOUSE_CTES + f"""
SELECT t.id_processo, t.numero_proposta,
       CASE WHEN t.situacao = 'REALIZADA' THEN 'REALIZADA' ELSE 'NÃO REALIZADA' END AS situacao,
       CASE WHEN t.urgente THEN 'SIM' ELSE 'NÃO' END AS urgente,
       strftime(t.data_inicio, '%d/%m/%Y') AS data_inicio, strftime(t.data_fim, '%d/%m/%Y') AS data_fim,
       upper(s.nome) AS nome_servidor, upper(c.nome) AS nome_cargo, upper(a.nome) AS nome_orgao,
       strftime(k.data_hora_emissao, '%d/%m/%Y %I:%M:%S') AS data_hora_emissao_passagem,
       coalesce({_label('l1')}, ' -  - ') AS origem_ida, coalesce({_label('l2')}, ' -  - ') AS destino_ida,
       coalesce({_label('l3')}, ' -  - ') AS origem_volta, coalesce({_label('l4')}, ' -  - ') AS destino_volta,
       k.valor, k.taxa_servico, k.valor + k.taxa_servico AS soma_total_valores
FROM tickets k JOIN trips t ON t.id = k.viagem_id
LEFT JOIN travellers s ON s.id = t.servidor_id LEFT JOIN positions c ON c.id = s.cargo_id
LEFT JOIN agencies a ON a.codigo = c.orgao_id
LEFT JOIN places l1 ON l1.id = k.local_origem_ida_id LEFT JOIN places l2 ON l2.id = k.local_destino_ida_id
LEFT JOIN places l3 ON l3.id = k.local_origem_volta_id LEFT JOIN places l4 ON l4.id = k.local_destino_volta_id
"""

TRIP_PAYMENTS_SQL = WAREHOUSE_CTES + "SELECT tipo_pagamento, valor FROM payments WHERE viagem_id = 1"

PAYMENT_TYPE_MIX_SQL = WAREHOUSE_CTES + f"""
SELECT upper(a.nome) AS orgao, p.tipo_pagamento, count(*) AS pagamentos, {_MONEY} AS total
FROM payments p JOIN agencies a ON a.codigo = p.orgao_pagador_id
GROUP BY a.nome, p.tipo_pagamento
"""

PAYMENT_RECONCILIATION_SQL = WAREHOUSE_CTES + """
, declared AS (
  SELECT DISTINCT t.id AS viagem_id, t.id_processo, pt.valor_diarias, pt.valor_passagens
  FROM pt JOIN trips t ON t.id_processo = pt.id_processo),
paid AS (
  SELECT viagem_id,
         sum(CASE WHEN tipo_pagamento = 'DIARIAS' THEN CAST(valor AS DECIMAL(38,10)) END) AS d,
         sum(CASE WHEN tipo_pagamento = 'PASSAGEM' THEN CAST(valor AS DECIMAL(38,10)) END) AS p
  FROM payments GROUP BY viagem_id),
joined AS (
  SELECT x.id_processo,
         CAST(round(CAST(x.valor_diarias AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS diarias_declaradas,
         coalesce(CAST(round(y.d, 2) AS DECIMAL(38,2)), 0) AS diarias_pagas,
         CAST(round(CAST(x.valor_passagens AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS passagens_declaradas,
         coalesce(CAST(round(y.p, 2) AS DECIMAL(38,2)), 0) AS passagens_pagas
  FROM declared x LEFT JOIN paid y ON y.viagem_id = x.viagem_id)
SELECT *, coalesce(diarias_declaradas = diarias_pagas AND passagens_declaradas = passagens_pagas, false) AS confere
FROM joined
"""

MONTHLY_URGENCY_SQL = WAREHOUSE_CTES + """
SELECT strftime(data_inicio, '%Y-%m') AS mes, count(*) AS viagens, count(*) FILTER (WHERE urgente) AS urgentes,
       count(*) FILTER (WHERE urgente) / count(*) AS taxa_urgencia
FROM trips GROUP BY mes
"""

LEG_PER_DIEM_DAYS_SQL = WAREHOUSE_CTES + f"""
, claims AS (
  SELECT t.id_processo, t.data_inicio, t.data_fim, x.numero_diarias
  FROM (SELECT DISTINCT * FROM pl) x JOIN trips t ON t.id_processo = x.id_processo
  {_place_join('a', 'x.pais_origem', 'x.uf_origem', 'x.cidade_origem')}
  {_place_join('b', 'x.pais_destino', 'x.uf_destino', 'x.cidade_destino')}
  WHERE a.id IS NOT NULL AND b.id IS NOT NULL AND x.data_origem IS NOT NULL AND x.data_destino IS NOT NULL
    AND x.meio_transporte IN {_in(TRANSPORT_CODES)})
SELECT id_processo, count(*) AS trechos, sum(numero_diarias) AS diarias_trechos,
       date_diff('day', data_inicio, data_fim) + 1 AS dias_viagem,
       coalesce(sum(numero_diarias) > date_diff('day', data_inicio, data_fim) + 1, false) AS excede
FROM claims GROUP BY id_processo, data_inicio, data_fim
"""

URGENCY_BY_AGENCY_SQL = WAREHOUSE_CTES + """
, requested AS (
  SELECT DISTINCT pt.id_processo, pt.orgao_solicitante, t.urgente, t.data_inicio
  FROM pt JOIN trips t ON t.id_processo = pt.id_processo)
SELECT r.orgao_solicitante, a.nome AS orgao, strftime(r.data_inicio, '%Y-%m') AS mes, count(*) AS viagens,
       count(*) FILTER (WHERE r.urgente) AS urgentes, count(*) FILTER (WHERE r.urgente) / count(*) AS taxa_urgencia
FROM requested r LEFT JOIN agencies a ON a.codigo = r.orgao_solicitante
GROUP BY r.orgao_solicitante, a.nome, mes
"""
