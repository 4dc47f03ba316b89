"""Reference SQL of the named queries, for DuckDB over the input tables as views.

Each ``*_SQL`` constant states what the query of the same name returns, written
independently of the DataFrame code as a chain of common table expressions
over views named after the inputs (``interaction_claims``, ``gene_crosswalk``
...). The tests run both and compare the rows. Queries whose rows are a
seeded free choice (the capped samples) have no reference SQL; their tests
check the stated properties instead.
"""

from __future__ import annotations

from linkgraph.functions.text import NULL_TOKENS, WHITESPACE_CLASS

_TOKENS = ", ".join(f"'{t}'" for t in NULL_TOKENS)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {_strip(x)} = '' OR {_strip(x)} IN ({_TOKENS}))"


def _clean(x: str) -> str:
    return f"CASE WHEN {_missing(x)} THEN NULL ELSE {_strip(x)} END"


def _null_token(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({_TOKENS}))"


def _curie(x: str) -> str:
    return (
        f"CASE WHEN contains({x}, ':') THEN {x} "
        f"WHEN contains({x}, '_') THEN regexp_replace({x}, '^([^_]*)_', '\\1:') ELSE {x} END"
    )


def _unlabeled(i: str, n: str) -> str:
    return (
        f"({n} IS NULL OR {_strip(n)} = '' OR {_strip(n)} = {_strip(i)} "
        f"OR regexp_matches({_strip(n)}, '^[A-Za-z][A-Za-z0-9]*[:_][0-9]+$'))"
    )


def _prefix_or_empty(x: str) -> str:
    return f"CASE WHEN contains({x}, ':') THEN split_part({x}, ':', 1) ELSE '' END"


_NOT_WS = "[^" + WHITESPACE_CLASS[1:-1] + "]"
_OBO = "/obo/([A-Za-z]+)_(" + _NOT_WS + "+)$"
_EFO = "(?i)/efo/(EFO_[0-9]+)"


def _token_curie(t: str) -> str:
    tail = f"string_split(regexp_replace({t}, '/+$', ''), '/')[-1]"
    return f"""CASE WHEN {t} = '' THEN NULL
      WHEN starts_with({t}, 'http') THEN
        CASE WHEN regexp_matches({t}, '{_OBO}')
               THEN regexp_extract({t}, '{_OBO}', 1) || ':' || regexp_extract({t}, '{_OBO}', 2)
             WHEN regexp_matches({t}, '{_EFO}')
               THEN regexp_replace(regexp_extract({t}, '{_EFO}', 1), '^([^_]*)_', '\\1:')
             WHEN (contains(lower({t}), 'orphanet') OR contains({t}, '/ORDO/'))
                  AND regexp_matches({tail}, '^[0-9]+$') THEN 'Orphanet:' || {tail}
             ELSE NULL END
      WHEN contains({t}, ':') THEN {t}
      WHEN contains({t}, '_') THEN regexp_replace({t}, '^([^_]*)_', '\\1:')
      ELSE NULL END"""


def _with(ctes: list[tuple[str, str]], final: str) -> str:
    return "WITH " + ",\n".join(f"{n} AS (\n{body}\n)" for n, body in ctes) + "\n" + final


# ---------------------------------------------------------------- shared CTEs
CLEAN_CLAIMS = ("clean_claims", f"""
SELECT DISTINCT {_strip('gene_symbol')} AS gene_symbol, {_strip('drug_name')} AS drug_name,
       coalesce({_clean('interaction_type')}, 'other/unknown') AS interaction_type,
       {_clean('ensembl_id')} AS ensembl_id, {_clean('claim_source')} AS claim_source,
       CAST(pmid AS BIGINT) AS pmid
FROM interaction_claims
WHERE NOT {_missing('gene_symbol')} AND NOT {_missing('drug_name')}""")

CLEAN_PAIRS = ("clean_pairs", f"""
SELECT DISTINCT {_strip('target_id')} AS target_id, {_strip('disease_id')} AS disease_id
FROM disease_associations
WHERE NOT {_missing('target_id')} AND NOT {_missing('disease_id')}""")

XW_SYMBOL = ("xw_symbol", f"""
SELECT upper({_strip('symbol')}) AS symbol, min(entrez_id) AS entrez_id
FROM gene_crosswalk WHERE entrez_id IS NOT NULL AND {_strip('symbol')} <> ''
GROUP BY 1""")

XW_ACCESSION = ("xw_accession", f"""
SELECT {_strip('ensembl_gene_id')} AS ensembl_id, min(entrez_id) AS entrez_id
FROM gene_crosswalk WHERE entrez_id IS NOT NULL AND {_strip('ensembl_gene_id')} <> ''
GROUP BY 1""")

PM_RESOLVED = ("pm_resolved", f"""
SELECT source_relationship, predicate FROM (
  SELECT source_relationship, predicate,
         row_number() OVER (PARTITION BY source_relationship ORDER BY rn DESC) AS pick
  FROM (SELECT lower({_strip('source_relationship')}) AS source_relationship,
               CASE WHEN biolink_predicate IS NULL OR {_strip('biolink_predicate')} IN ('', 'nan')
                    THEN NULL ELSE biolink_predicate END AS predicate,
               row_number() OVER () AS rn
        FROM predicate_map))
WHERE pick = 1""")

RESOLVED_CLAIMS = ("resolved_claims", """
SELECT c.*, 'NCBIGene:' || CAST(x.entrez_id AS VARCHAR) AS gene_id
FROM clean_claims c JOIN xw_symbol x ON upper(c.gene_symbol) = x.symbol""")

RESOLVED_PAIRS = ("resolved_pairs", """
SELECT p.target_id, p.disease_id, 'NCBIGene:' || CAST(x.entrez_id AS VARCHAR) AS gene_id
FROM clean_pairs p JOIN xw_accession x ON p.target_id = x.ensembl_id""")

MAPPED = ("mapped", """
SELECT r.drug_name, r.gene_id, lower(r.interaction_type) AS source_relationship, pm.predicate
FROM resolved_claims r JOIN pm_resolved pm ON lower(r.interaction_type) = pm.source_relationship
WHERE pm.predicate IS NOT NULL""")

EDGES_DG = ("edges_dg", """
SELECT 'DRUG_NAME:' || drug_name AS subject, predicate, gene_id AS object,
       'biolink:ChemicalEntity' AS subject_category, 'biolink:Gene' AS object_category,
       'DGIdb' AS knowledge_source, source_relationship
FROM mapped""")

EDGES_GD = ("edges_gd", f"""
SELECT gene_id AS subject, 'biolink:gene_associated_with_condition' AS predicate,
       {_curie('disease_id')} AS object, 'biolink:Gene' AS subject_category,
       'biolink:Disease' AS object_category, 'OpenTargets' AS knowledge_source,
       'associated_with' AS source_relationship
FROM resolved_pairs""")

BUILD_EDGES = ("build_edges", "SELECT * FROM edges_dg UNION ALL SELECT * FROM edges_gd")

GENE_NODES = ("gene_nodes", """
SELECT gene_id AS id, 'biolink:Gene' AS category, coalesce(min(sym), min(acc)) AS name
FROM (SELECT gene_id, upper(gene_symbol) AS sym, NULL AS acc FROM resolved_claims
      UNION ALL SELECT gene_id, NULL, target_id FROM resolved_pairs)
GROUP BY gene_id""")

DISEASE_NODES = ("disease_nodes", """
SELECT DISTINCT object AS id, 'biolink:Disease' AS category, object AS name FROM edges_gd""")

BUILD_NODES = ("build_nodes", """
SELECT * FROM disease_nodes
UNION ALL SELECT * FROM gene_nodes WHERE id NOT IN (SELECT id FROM disease_nodes)
UNION ALL SELECT DISTINCT subject, 'biolink:ChemicalEntity', substr(subject, 11) FROM edges_dg
          WHERE subject NOT IN (SELECT id FROM disease_nodes)""")

UNRESOLVED = ("unresolved", """
SELECT 'claims' AS source, upper(gene_symbol) AS key, count(*) AS n FROM clean_claims
WHERE upper(gene_symbol) NOT IN (SELECT symbol FROM xw_symbol) GROUP BY 2
UNION ALL
SELECT 'associations', target_id, count(*) FROM clean_pairs
WHERE target_id NOT IN (SELECT ensembl_id FROM xw_accession) GROUP BY 2""")

LIVE = ("live", f"""
SELECT * FROM ontology_terms
WHERE starts_with(id, 'MONDO:') AND lower({_strip("coalesce(deprecated, '')")}) <> 'true'""")

ONTO_LABELS = ("onto_labels", f"""
SELECT {_strip('id')} AS id, {_strip('name')} AS label FROM live WHERE {_strip('name')} <> ''""")

TOKENS = ("tokens", f"""
SELECT mondo_id, {_strip('tok')} AS token FROM (
  SELECT {_strip('id')} AS mondo_id, unnest(string_split(concat_ws('|', xref, same_as), '|')) AS tok FROM live)
WHERE {_strip('tok')} <> ''""")

XREF_PAIRS = ("xref_pairs", f"""
SELECT DISTINCT mondo_id, curie FROM (SELECT mondo_id, {_token_curie('token')} AS curie FROM tokens)
WHERE curie IS NOT NULL""")

XREF_UNIQUE = ("xref_unique", """
SELECT curie, min(mondo_id) AS mondo_id FROM xref_pairs GROUP BY curie HAVING count(DISTINCT mondo_id) = 1""")

XREF_AMBIGUOUS = ("xref_ambiguous", """
SELECT curie, list_sort(list(DISTINCT mondo_id)) AS mondo_ids FROM xref_pairs
GROUP BY curie HAVING count(DISTINCT mondo_id) >= 2""")

NORM_REPORT = ("norm_report", """
SELECT source_id,
       CASE WHEN status = 'mapped' THEN target WHEN status = 'already_mondo' THEN source_id ELSE '' END AS mondo_id,
       prefix, status = 'mapped' AS normalized, status
FROM (SELECT *, CASE WHEN prefix = 'MONDO' THEN 'already_mondo'
                     WHEN prefix IN ('EFO', 'DOID', 'Orphanet', 'OTAR') AND target IS NOT NULL THEN 'mapped'
                     WHEN prefix IN ('EFO', 'DOID', 'Orphanet', 'OTAR') THEN 'unmapped'
                     ELSE 'skipped_prefix' END AS status
      FROM (SELECT n.id AS source_id, split_part(n.id, ':', 1) AS prefix, u.mondo_id AS target
            FROM build_nodes n LEFT JOIN xref_unique u ON n.id = u.curie
            WHERE n.category = 'biolink:Disease'))""")

REWRITES = ("rewrites", "SELECT source_id, mondo_id FROM norm_report WHERE status = 'mapped'")

NORM_NODES = ("norm_nodes", """
SELECT id, min(category) AS category, coalesce(min(CASE WHEN name <> id THEN name END), id) AS name
FROM (SELECT coalesce(r.mondo_id, n.id) AS id, n.category, n.name
      FROM build_nodes n LEFT JOIN rewrites r ON n.id = r.source_id)
GROUP BY id""")

NORM_EDGES = ("norm_edges", """
SELECT e.subject, e.predicate,
       CASE WHEN e.object_category = 'biolink:Disease' AND r.mondo_id IS NOT NULL THEN r.mondo_id ELSE e.object END AS object,
       e.subject_category, e.object_category, e.knowledge_source, e.source_relationship
FROM build_edges e LEFT JOIN rewrites r ON e.object = r.source_id""")

NAME_PRIMARY = ("name_primary", """
SELECT n.id, n.category,
       CASE WHEN starts_with(n.id, 'MONDO:') AND l.label IS NOT NULL THEN l.label ELSE n.name END AS name
FROM norm_nodes n LEFT JOIN onto_labels l ON n.id = l.id""")

CACHE_SCAN = ("cache_scan", f"""
SELECT {_strip("coalesce(curie, '')")} AS curie, {_strip("coalesce(label, '')")} AS label,
       {_strip("coalesce(ontology, '')")} AS ontology,
       lower({_strip("coalesce(obsolete, '')")}) = 'true' AS obsolete
FROM label_cache WHERE {_strip("coalesce(label, '')")} <> ''""")

GRAPH_NODES = ("graph_nodes", f"""
SELECT p.id, p.category,
       CASE WHEN {_unlabeled('p.id', 'p.name')} AND c.label IS NOT NULL THEN c.label ELSE p.name END AS name
FROM name_primary p LEFT JOIN cache_scan c ON {_strip('p.id')} = c.curie""")

GRAPH_EDGES = ("graph_edges", "SELECT * FROM norm_edges")

UNLABELED = ("unlabeled_ids", f"""
SELECT DISTINCT {_strip('id')} AS id FROM graph_nodes
WHERE category = 'biolink:Disease' AND {_unlabeled('id', 'name')}""")

ALIASES = ("aliases", f"""
SELECT entrez_id, list_sort(list(DISTINCT item)) AS synonyms
FROM (SELECT entrez_id, upper({_strip('raw_item')}) AS item, upper({_strip('symbol')}) AS own
      FROM (SELECT entrez_id, symbol,
                   unnest(list_concat(string_split(coalesce(alias_symbol, ''), '|'),
                                      string_split(coalesce(prev_symbol, ''), '|'))) AS raw_item
            FROM gene_crosswalk WHERE entrez_id IS NOT NULL))
WHERE item <> '' AND item IS DISTINCT FROM own
GROUP BY entrez_id""")

SYNONYMS = ("synonyms", """
SELECT id, primary_symbol, unnest(synonyms) AS synonym
FROM (SELECT n.id, n.name AS primary_symbol, a.synonyms FROM graph_nodes n
      JOIN aliases a ON regexp_replace(n.id, '^[^:]*:', '') = CAST(a.entrez_id AS VARCHAR)
      WHERE n.category = 'biolink:Gene')""")

FANOUT = ("fanout", f"""
SELECT c.gene_symbol, c.drug_name, c.interaction_type, p.ensembl_id
FROM (SELECT upper({_strip('gene_symbol')}) AS gene_symbol, drug_name, interaction_type
      FROM (SELECT DISTINCT gene_symbol, drug_name, interaction_type FROM interaction_claims
            WHERE NOT {_null_token('gene_symbol')} AND NOT {_null_token('drug_name')})) c
LEFT JOIN (SELECT DISTINCT upper({_strip('symbol')}) AS symbol, ensembl_gene_id AS ensembl_id
           FROM gene_crosswalk WHERE NOT {_null_token('symbol')} AND NOT {_null_token('ensembl_gene_id')}) p
  ON c.gene_symbol = p.symbol""")

SHARED = ("shared", f"""
SELECT DISTINCT ensembl_id FROM fanout WHERE ensembl_id IS NOT NULL
  AND ensembl_id IN (SELECT target_id FROM disease_associations
                     WHERE NOT {_null_token('target_id')} AND NOT {_null_token('disease_id')})""")

SAMPLE_KEYS = ("sample_keys", """
SELECT ensembl_id FROM shared ORDER BY md5('42|' || ensembl_id), ensembl_id LIMIT 150""")

_BASE = [CLEAN_CLAIMS, CLEAN_PAIRS, XW_SYMBOL, XW_ACCESSION, PM_RESOLVED, RESOLVED_CLAIMS, RESOLVED_PAIRS,
         MAPPED, EDGES_DG, EDGES_GD, BUILD_EDGES, GENE_NODES, DISEASE_NODES, BUILD_NODES]
_ONTO = [LIVE, ONTO_LABELS, TOKENS, XREF_PAIRS, XREF_UNIQUE, XREF_AMBIGUOUS]
_NORM = _BASE + _ONTO + [NORM_REPORT, REWRITES, NORM_NODES, NORM_EDGES]
_GRAPH = _NORM + [NAME_PRIMARY, CACHE_SCAN, GRAPH_NODES, GRAPH_EDGES]

_LOOKUPS = ("lookups", """
SELECT row_number() OVER () AS lid, * FROM term_lookups""")

_TERM_JSON = ('{"_embedded": {"terms": [{"label": "VARCHAR", "ontology_name": "VARCHAR", "iri": "VARCHAR", '
              '"is_obsolete": "BOOLEAN", "is_defining_ontology": "BOOLEAN"}]}}')

CANDIDATES = ("candidates", f"""
SELECT lid, t, pos FROM (
  SELECT lid, unnest(terms) AS t, generate_subscripts(terms, 1) - 1 AS pos
  FROM (SELECT lid, CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body)
                         THEN json_transform(body, '{_TERM_JSON}')._embedded.terms END AS terms
        FROM lookups))
WHERE coalesce({_strip('t.label')}, '') <> ''""")

BEST = ("best", """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lid ORDER BY coalesce(t.is_obsolete, false),
                                                    NOT coalesce(t.is_defining_ontology, false), pos) AS r
               FROM candidates) WHERE r = 1""")

RECORDS = ("records", f"""
SELECT {_strip('l.curie')} AS curie,
       CASE WHEN b.lid IS NULL THEN '' ELSE coalesce({_strip('b.t.label')}, '') END AS label,
       CASE WHEN b.lid IS NULL THEN '' ELSE coalesce({_strip('b.t.ontology_name')}, '') END AS ontology,
       CASE WHEN b.lid IS NULL THEN '' WHEN b.t.is_obsolete THEN 'true' ELSE 'false' END AS obsolete,
       CASE WHEN b.lid IS NULL THEN '' ELSE coalesce({_strip('b.t.iri')}, '') END AS iri,
       CASE WHEN b.lid IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       l.fetched_at
FROM lookups l LEFT JOIN best b ON l.lid = b.lid""")

_LATEST = """
SELECT curie, label, ontology, obsolete, iri, status FROM (
  SELECT *, row_number() OVER (PARTITION BY curie ORDER BY fetched_at DESC,
                                CASE WHEN status = 'ok' THEN 0 ELSE 1 END, label) AS r
  FROM records WHERE curie IN (SELECT {col} FROM {ids})) WHERE r = 1"""

PENDING = ("pending", f"""
SELECT id AS curie FROM unlabeled_ids WHERE id NOT IN (SELECT {_strip('curie')} FROM label_cache)""")

_LABELS = [_LOOKUPS, CANDIDATES, BEST, RECORDS]

# ---------------------------------------------------------------- per query
INGEST_INTERACTIONS_SQL = _with([CLEAN_CLAIMS], "SELECT * FROM clean_claims")
INGEST_ASSOCIATIONS_SQL = _with([CLEAN_PAIRS], "SELECT * FROM clean_pairs")
TYPE_HISTOGRAM_SQL = _with([CLEAN_CLAIMS], "SELECT interaction_type, count(*) AS n FROM clean_claims GROUP BY 1")
CROSSWALK_BY_SYMBOL_SQL = _with([XW_SYMBOL], "SELECT * FROM xw_symbol")
CROSSWALK_BY_ACCESSION_SQL = _with([XW_ACCESSION], "SELECT * FROM xw_accession")
LOOKUP_KEY_CONFLICTS_SQL = f"""
SELECT lookup, key, list_sort(list(DISTINCT entrez_id)) AS entrez_ids, min(entrez_id) AS chosen
FROM (SELECT 'symbol' AS lookup, upper({_strip('symbol')}) AS key, entrez_id FROM gene_crosswalk
      WHERE entrez_id IS NOT NULL AND {_strip('symbol')} <> ''
      UNION ALL
      SELECT 'accession', {_strip('ensembl_gene_id')}, entrez_id FROM gene_crosswalk
      WHERE entrez_id IS NOT NULL AND {_strip('ensembl_gene_id')} <> '')
GROUP BY lookup, key HAVING count(DISTINCT entrez_id) >= 2"""
ALIAS_SETS_SQL = _with([ALIASES], "SELECT * FROM aliases")
CROSSWALK_FANOUT_SQL = _with([FANOUT], "SELECT * FROM fanout")
CROSSWALK_SYMBOL_COLLISIONS_SQL = _with([XW_SYMBOL], f"""
SELECT DISTINCT a.symbol, a.entrez_id, a.kind, x.entrez_id AS owner_entrez_id
FROM (SELECT upper({_strip('item')}) AS symbol, entrez_id, kind, upper({_strip('own')}) AS own
      FROM (SELECT entrez_id, symbol AS own, 'alias' AS kind,
                   unnest(string_split(coalesce(alias_symbol, ''), '|')) AS item
            FROM gene_crosswalk WHERE entrez_id IS NOT NULL
            UNION ALL
            SELECT entrez_id, symbol, 'previous', unnest(string_split(coalesce(prev_symbol, ''), '|'))
            FROM gene_crosswalk WHERE entrez_id IS NOT NULL)) a
JOIN xw_symbol x ON x.symbol = a.symbol
WHERE a.symbol <> '' AND a.symbol IS DISTINCT FROM a.own AND x.entrez_id <> a.entrez_id""")
CURIE_NORMALIZE_SQL = _with([CLEAN_PAIRS], f"SELECT DISTINCT disease_id AS raw, {_curie('disease_id')} AS curie FROM clean_pairs")
PREDICATE_MAP_RESOLVED_SQL = _with([PM_RESOLVED], "SELECT * FROM pm_resolved")
RESOLVE_BY_SYMBOL_SQL = _with(_BASE[:6], "SELECT * FROM resolved_claims")
RESOLVE_BY_ACCESSION_SQL = _with(_BASE[:7], "SELECT * FROM resolved_pairs")
MAP_PREDICATES_SQL = _with(_BASE[:8], "SELECT * FROM mapped")
EDGES_DRUG_GENE_SQL = _with(_BASE[:9], "SELECT * FROM edges_dg")
EDGES_GENE_DISEASE_SQL = _with(_BASE[:10], "SELECT * FROM edges_gd")
BUILD_EDGES_SQL = _with(_BASE[:11], "SELECT * FROM build_edges")
GENE_NODES_SQL = _with(_BASE[:12], "SELECT * FROM gene_nodes")
BUILD_NODES_SQL = _with(_BASE, "SELECT * FROM build_nodes")
UNRESOLVED_GENE_KEYS_SQL = _with(_BASE[:4] + [UNRESOLVED], "SELECT * FROM unresolved")
MAPPING_STATS_SQL = _with(_BASE[:6] + [UNRESOLVED], """
SELECT coalesce((SELECT list_sort(list(DISTINCT lower(interaction_type))) FROM resolved_claims
                 WHERE lower(interaction_type) NOT IN
                       (SELECT source_relationship FROM pm_resolved WHERE predicate IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS unmapped_predicates,
       (SELECT count(DISTINCT key) FROM unresolved) AS genes_without_id""")
CONNECTING_GENES_SQL = _with(_BASE[:11], """
SELECT DISTINCT object AS gene_id FROM build_edges WHERE knowledge_source = 'DGIdb'
  AND object IN (SELECT subject FROM build_edges WHERE knowledge_source = 'OpenTargets')""")

ONTOLOGY_LIVE_TERMS_SQL = _with([LIVE], "SELECT id, name FROM live")
ONTOLOGY_LABELS_SQL = _with([LIVE, ONTO_LABELS], "SELECT * FROM onto_labels")
XREF_TOKEN_PARSE_SQL = _with([LIVE, TOKENS], f"SELECT token, {_token_curie('token')} AS curie FROM (SELECT DISTINCT token FROM tokens)")
XREF_EXPLODE_SQL = _with(_ONTO[:4], "SELECT * FROM xref_pairs")
XREF_UNIQUE_SQL = _with(_ONTO[:5], "SELECT * FROM xref_unique")
XREF_AMBIGUOUS_SQL = _with(_ONTO, "SELECT * FROM xref_ambiguous")
NORMALIZE_REPORT_SQL = _with(_BASE + _ONTO + [NORM_REPORT], "SELECT * FROM norm_report")
NORMALIZE_NODES_SQL = _with(_NORM, "SELECT * FROM norm_nodes")
NORMALIZE_EDGES_SQL = _with(_NORM, "SELECT * FROM norm_edges")
NORMALIZE_STATS_SQL = _with(_NORM, """
SELECT n_mapped, n_candidates, CASE WHEN n_candidates > 0 THEN n_mapped / n_candidates END AS rate,
       (SELECT count(*) FROM xref_ambiguous) AS n_ambiguous
FROM (SELECT count(*) FILTER (WHERE status = 'mapped') AS n_mapped,
             count(*) FILTER (WHERE status IN ('mapped', 'unmapped')) AS n_candidates FROM norm_report)""")

LABEL_CACHE_SCAN_SQL = _with([CACHE_SCAN], "SELECT * FROM cache_scan")
UNLABELED_FLAG_SQL = _with(_NORM, f"SELECT id, name, {_unlabeled('id', 'name')} AS unlabeled FROM norm_nodes")
NAME_PRIMARY_SQL = _with(_NORM + [NAME_PRIMARY], "SELECT * FROM name_primary")
GRAPH_BUILD_NODES_SQL = _with(_GRAPH, "SELECT * FROM graph_nodes")
GRAPH_BUILD_EDGES_SQL = _with(_GRAPH, "SELECT * FROM graph_edges")

_REPORT = ("report", f"""
SELECT n.id, 'MONDO' AS prefix, n.name AS previous_name, l.label, 'mondo_release' AS label_source,
       'mondo' AS label_ontology, CAST(NULL AS BOOLEAN) AS obsolete_term, l.label IS NOT NULL AS matched,
       n.category AS current_category, CAST(NULL AS VARCHAR) AS suggested_category
FROM norm_nodes n LEFT JOIN onto_labels l ON n.id = l.id
WHERE starts_with(n.id, 'MONDO:') AND EXISTS (SELECT 1 FROM onto_labels)
UNION ALL
SELECT {_strip('p.id')}, {_prefix_or_empty(_strip('p.id'))}, p.name, c.label, 'ols4', c.ontology, c.obsolete,
       c.label IS NOT NULL, p.category,
       CASE {_prefix_or_empty(_strip('p.id'))} WHEN 'GO' THEN 'biolink:BiologicalProcessOrActivity'
            WHEN 'HP' THEN 'biolink:PhenotypicFeature' WHEN 'MP' THEN 'biolink:PhenotypicFeature'
            WHEN 'OBA' THEN 'biolink:PhenotypicFeature' ELSE NULL END
FROM name_primary p LEFT JOIN cache_scan c ON {_strip('p.id')} = c.curie
WHERE {_unlabeled('p.id', 'p.name')} AND EXISTS (SELECT 1 FROM cache_scan)""")

NAMING_REPORT_SQL = _with(_GRAPH + [_REPORT], "SELECT * FROM report")
NAMING_COVERAGE_SQL = _with(_GRAPH + [_REPORT], """
SELECT label_source, count(*) FILTER (WHERE matched) AS n_matched, count(*) AS n_rows FROM report GROUP BY 1""")
CATEGORY_SUGGESTIONS_SQL = _with(_GRAPH + [_REPORT], """
SELECT prefix, min(suggested_category) AS suggested_category, count(*) AS n FROM report
WHERE suggested_category IS NOT NULL GROUP BY 1""")
FIND_UNLABELED_SQL = _with(_GRAPH + [UNLABELED], "SELECT * FROM unlabeled_ids")
UNNAMED_BY_PREFIX_SQL = _with(_GRAPH + [UNLABELED], f"""
SELECT {_prefix_or_empty('id')} AS prefix, count(*) AS n FROM unlabeled_ids GROUP BY 1""")
GENE_SYNONYMS_SQL = _with(_GRAPH + [ALIASES, SYNONYMS], "SELECT * FROM synonyms")
ALIAS_STATS_SQL = _with(_GRAPH + [ALIASES, SYNONYMS], "SELECT count(*) AS n_rows, count(DISTINCT id) AS n_genes FROM synonyms")

GRAPH_SUMMARY_SQL = _with(_GRAPH, """
SELECT (SELECT count(*) FROM graph_nodes) AS n_nodes, (SELECT count(*) FROM graph_edges) AS n_edges,
       CAST(len(c) AS BIGINT) AS n_categories, CAST(len(p) AS BIGINT) AS n_predicates, c AS categories, p AS predicates
FROM (SELECT coalesce((SELECT list_sort(list(DISTINCT category)) FROM graph_nodes WHERE category IS NOT NULL), CAST([] AS VARCHAR[])) AS c,
             coalesce((SELECT list_sort(list(DISTINCT predicate)) FROM graph_edges WHERE predicate IS NOT NULL), CAST([] AS VARCHAR[])) AS p)""")
EDGE_PREDICATE_COUNTS_SQL = _with(_GRAPH, "SELECT knowledge_source, predicate, count(*) AS n FROM graph_edges GROUP BY 1, 2")

_VIOLATIONS = ("violations", """
SELECT DISTINCT 'category' AS kind, category AS term FROM graph_nodes
WHERE category IS NOT NULL AND category NOT IN (SELECT term FROM model_terms WHERE kind = 'category')
UNION ALL
SELECT DISTINCT 'predicate', predicate FROM graph_edges
WHERE predicate IS NOT NULL AND predicate NOT IN (SELECT term FROM model_terms WHERE kind = 'predicate')""")

_GATE = ("gate", """
SELECT n_rows, n_unnamed, n_rows - n_unnamed AS n_named,
       CASE WHEN n_rows = 0 THEN 100.0 ELSE round(100.0 * (n_rows - n_unnamed) / n_rows, 1) END AS pct,
       CAST(0 AS BIGINT) AS allow, n_unnamed <= 0 AS passed
FROM (SELECT count(*) AS n_rows, (SELECT count(*) FROM unlabeled_ids) AS n_unnamed
      FROM graph_nodes WHERE category = 'biolink:Disease')""")

VOCAB_VIOLATIONS_SQL = _with(_GRAPH + [_VIOLATIONS], "SELECT * FROM violations")
NAMING_GATE_SQL = _with(_GRAPH + [UNLABELED, _GATE], "SELECT * FROM gate")
QUALITY_GATE_SQL = _with(_GRAPH + [UNLABELED, _GATE, _VIOLATIONS], """
SELECT terms_ok, naming_ok, terms_ok AND naming_ok AS passed
FROM (SELECT NOT EXISTS (SELECT 1 FROM violations) AS terms_ok, (SELECT passed FROM gate) AS naming_ok)""")

_HOPS = [
    ("hop1", """SELECT DISTINCT e.subject AS drug, e.predicate, e.object AS gene, n.name AS gene_name
                FROM graph_edges e LEFT JOIN graph_nodes n ON n.id = e.object WHERE e.knowledge_source = 'DGIdb'"""),
    ("hop2", """SELECT DISTINCT e.subject AS gene, e.object AS disease, n.name AS disease_name
                FROM graph_edges e LEFT JOIN graph_nodes n ON n.id = e.object WHERE e.knowledge_source = 'OpenTargets'"""),
]
DRUG_DISEASE_PATHS_SQL = _with(_GRAPH + _HOPS, """
SELECT h1.drug, h1.predicate, h1.gene, h1.gene_name, h2.disease, h2.disease_name
FROM hop1 h1 JOIN hop2 h2 ON h1.gene = h2.gene""")
GENE_PATH_FANOUT_SQL = _with(_GRAPH, """
SELECT gene, n_drugs, n_diseases, n_drugs * n_diseases AS n_pairs
FROM (SELECT object AS gene, count(DISTINCT subject) AS n_drugs FROM graph_edges WHERE knowledge_source = 'DGIdb' GROUP BY 1)
JOIN (SELECT subject AS gene, count(DISTINCT object) AS n_diseases FROM graph_edges WHERE knowledge_source = 'OpenTargets' GROUP BY 1)
USING (gene)""")
PREDICATE_PATH_COUNTS_SQL = _with(_GRAPH + _HOPS, """
SELECT h1.predicate, count(DISTINCT h1.gene) AS n_genes, count(DISTINCT h1.drug) AS n_drugs, count(*) AS n_paths
FROM hop1 h1 JOIN hop2 h2 ON h1.gene = h2.gene
GROUP BY h1.predicate""")
DISEASE_DRUG_REACH_SQL = _with(_GRAPH + _HOPS, """
SELECT h2.disease, count(DISTINCT h2.gene) AS n_genes, count(DISTINCT h1.drug) AS n_drugs
FROM hop1 h1 JOIN hop2 h2 ON h1.gene = h2.gene
GROUP BY h2.disease""")
NEIGHBORHOOD_SQL = _with(_GRAPH + [
    ("picked", """
SELECT * FROM (SELECT 'drug' AS side, subject AS node_id, predicate FROM graph_edges
               WHERE knowledge_source = 'DGIdb' AND object = 'NCBIGene:99999999' ORDER BY subject, predicate LIMIT 8)
UNION ALL
SELECT * FROM (SELECT 'disease', object, predicate FROM graph_edges
               WHERE knowledge_source = 'OpenTargets' AND subject = 'NCBIGene:99999999' ORDER BY object, predicate LIMIT 10)""")],
    """
SELECT side, node_id,
       CASE WHEN side = 'disease' THEN CASE WHEN coalesce(n.name, node_id) <> '' AND coalesce(n.name, node_id) <> node_id
                                            THEN coalesce(n.name, node_id) ELSE node_id END
            ELSE CASE WHEN coalesce(n.name, node_id) <> '' THEN coalesce(n.name, node_id)
                      ELSE regexp_replace(node_id, '^[^:]*:', '') END END AS label,
       predicate
FROM picked LEFT JOIN graph_nodes n ON n.id = picked.node_id""")

SHARED_KEYS_SQL = _with([FANOUT, SHARED], "SELECT * FROM shared")
SAMPLE_KEYS_SQL = _with([FANOUT, SHARED, SAMPLE_KEYS], "SELECT * FROM sample_keys")
SAMPLE_CONNECTIVITY_SQL = SAMPLE_KEYS_SQL

PICK_BEST_TERM_SQL = _with(_LABELS[:3], f"""
SELECT {_strip('l.curie')} AS curie, l.fetched_at, {_strip('b.t.label')} AS label,
       {_strip('b.t.ontology_name')} AS ontology, CAST(b.pos AS INTEGER) AS candidate_no
FROM lookups l JOIN best b ON l.lid = b.lid""")
RESOLVE_CANDIDATES_SQL = _with(_LABELS, "SELECT * FROM records")
LABELS_PENDING_SQL = _with(_GRAPH + [UNLABELED, PENDING], "SELECT * FROM pending")
LABEL_CACHE_REFRESH_SQL = _with(_GRAPH + [UNLABELED, PENDING] + _LABELS, f"""
SELECT coalesce(curie, '') AS curie, coalesce(label, '') AS label, coalesce(ontology, '') AS ontology,
       coalesce(obsolete, '') AS obsolete, coalesce(iri, '') AS iri, coalesce(status, '') AS status FROM label_cache
UNION ALL {_LATEST.format(col='curie', ids='pending')}""")
LABEL_CACHE_REBUILD_SQL = _with(_GRAPH + [UNLABELED] + _LABELS, "SELECT * FROM (" + _LATEST.format(col="id", ids="unlabeled_ids") + ")")

DANGLING_EDGES_SQL = _with(_GRAPH, """
SELECT e.end_name AS "end", e.id, count(*) AS n
FROM (SELECT 'subject' AS end_name, subject AS id FROM graph_edges
      UNION ALL SELECT 'object', object FROM graph_edges) e
WHERE e.id NOT IN (SELECT id FROM graph_nodes)
GROUP BY 1, 2""")
UNMAPPED_TYPE_COUNTS_SQL = _with(_BASE[:6], """
SELECT lower(r.interaction_type) AS source_relationship, count(*) AS n_claims,
       lower(r.interaction_type) IN (SELECT source_relationship FROM pm_resolved) AS in_map
FROM resolved_claims r
WHERE lower(r.interaction_type) NOT IN (SELECT source_relationship FROM pm_resolved WHERE predicate IS NOT NULL)
GROUP BY 1""")
NORMALIZATION_COLLISIONS_SQL = _with(_BASE + _ONTO + [NORM_REPORT], """
SELECT mondo_id, count(DISTINCT source_id) AS n_sources, list_sort(list(DISTINCT source_id)) AS source_ids
FROM norm_report WHERE status IN ('mapped', 'already_mondo')
GROUP BY mondo_id HAVING count(DISTINCT source_id) >= 2""")

CLAIM_EDGES = ("claim_edges", """
SELECT 'DRUG_NAME:' || r.drug_name AS subject, pm.predicate, r.gene_id AS object, r.claim_source, r.pmid
FROM resolved_claims r JOIN pm_resolved pm ON lower(r.interaction_type) = pm.source_relationship
WHERE pm.predicate IS NOT NULL""")
ASSOCIATION_EDGES = ("association_edges", f"""
SELECT p.gene_id AS subject, coalesce(w.mondo_id, {_curie('p.disease_id')}) AS object, p.target_id, p.disease_id,
       {_strip('a.datatype')} AS datatype, CASE WHEN NOT isnan(a.association_score) THEN a.association_score END AS score
FROM resolved_pairs p
JOIN disease_associations a ON {_strip('a.target_id')} = p.target_id AND {_strip('a.disease_id')} = p.disease_id
LEFT JOIN rewrites w ON w.source_id = {_curie('p.disease_id')}""")
EVIDENCE = ("evidence", """
SELECT subject, predicate, object, 'DGIdb' AS knowledge_source, count(*) AS n_edges,
       coalesce(list_sort(list(DISTINCT claim_source) FILTER (claim_source IS NOT NULL)), []) AS sources,
       coalesce(list_sort(list(DISTINCT pmid) FILTER (pmid IS NOT NULL)), []) AS publications, CAST(NULL AS DOUBLE) AS best_score
FROM claim_edges GROUP BY 1, 2, 3
UNION ALL
SELECT subject, 'biolink:gene_associated_with_condition', object, 'OpenTargets', count(DISTINCT (target_id, disease_id)),
       coalesce(list_sort(list(DISTINCT datatype) FILTER (datatype <> '')), []), [], max(score)
FROM association_edges GROUP BY subject, object""")
_EVIDENCE = _GRAPH + [CLAIM_EDGES, ASSOCIATION_EDGES, EVIDENCE]

EDGE_EVIDENCE_SQL = _with(_EVIDENCE, "SELECT * FROM evidence")
DRUG_DISEASE_RANKING_SQL = _with(_EVIDENCE, """
SELECT drug, CAST(rank AS INTEGER) AS rank, disease, n.name AS disease_name, n_genes, best_score
FROM (SELECT *, row_number() OVER (PARTITION BY drug ORDER BY n_genes DESC, best_score DESC NULLS LAST, disease) AS rank
      FROM (SELECT d.subject AS drug, e.object AS disease, count(DISTINCT d.object) AS n_genes, max(e.best_score) AS best_score
            FROM (SELECT DISTINCT subject, object FROM edges_dg) d
            JOIN evidence e ON e.subject = d.object AND e.knowledge_source = 'OpenTargets'
            GROUP BY 1, 2))
JOIN graph_nodes n ON n.id = disease WHERE rank <= 10""")
DIRECTION_CONFLICTS_SQL = _with(_BASE + [CLAIM_EDGES], """
SELECT subject AS drug, object AS gene,
       count(*) FILTER (predicate = 'biolink:positively_regulates') AS n_up,
       count(*) FILTER (predicate = 'biolink:negatively_regulates') AS n_down,
       coalesce(list_sort(list(DISTINCT claim_source) FILTER (
           predicate = 'biolink:positively_regulates' AND claim_source IS NOT NULL)), []) AS up_sources,
       coalesce(list_sort(list(DISTINCT claim_source) FILTER (
           predicate = 'biolink:negatively_regulates' AND claim_source IS NOT NULL)), []) AS down_sources
FROM claim_edges GROUP BY 1, 2 HAVING n_up > 0 AND n_down > 0""")
DRUG_SPELLINGS_SQL = _with(_BASE, f"""
SELECT upper(regexp_replace({_strip('substr(subject, 11)')}, '{WHITESPACE_CLASS}+', ' ', 'g')) AS spelling,
       list_sort(list(DISTINCT subject)) AS ids, count(*) AS n_edges, count(DISTINCT object) AS n_genes
FROM edges_dg GROUP BY 1 HAVING count(DISTINCT subject) > 1""")
NAMING_BY_CATEGORY_SQL = _with(_GRAPH, f"""
SELECT category, n_rows, n_unnamed, n_rows - n_unnamed AS n_named,
       CASE WHEN n_rows = 0 THEN 100.0::DOUBLE ELSE 100.0::DOUBLE * (n_rows - n_unnamed) / n_rows END AS pct, n_unnamed = 0 AS passed
FROM (SELECT coalesce(category, 'all') AS category, count(*) AS n_rows,
             count(DISTINCT CASE WHEN {_unlabeled('id', 'name')} THEN {_strip('id')} END) AS n_unnamed
      FROM graph_nodes GROUP BY GROUPING SETS ((category), ()))""")
QUALIFIED_EDGES_SQL = _with(_BASE, """
SELECT subject, CASE WHEN general THEN 'biolink:affects' ELSE predicate END AS predicate, object, direction,
       CASE WHEN direction IS NOT NULL THEN 'activity' END AS aspect,
       CASE WHEN general THEN CASE source_relationship
            WHEN 'activator' THEN 'activation' WHEN 'agonist' THEN 'agonism' WHEN 'antagonist' THEN 'antagonism'
            WHEN 'blocker' THEN 'molecular_channel_blockage' WHEN 'cleavage' THEN 'cleavage'
            WHEN 'inhibitor' THEN 'inhibition' WHEN 'inverse agonist' THEN 'inverse_agonism'
            WHEN 'modulator' THEN 'modulation' WHEN 'negative modulator' THEN 'negative_modulation'
            WHEN 'partial agonist' THEN 'partial_agonism' WHEN 'positive modulator' THEN 'positive_modulation'
            WHEN 'potentiator' THEN 'potentiation' END END AS mechanism,
       source_relationship
FROM (SELECT *, predicate IN ('biolink:affects', 'biolink:regulates', 'biolink:positively_regulates', 'biolink:negatively_regulates') AS general,
             CASE predicate WHEN 'biolink:negatively_regulates' THEN 'decreased' WHEN 'biolink:positively_regulates' THEN 'increased' END AS direction
      FROM edges_dg)""")
CATEGORY_SPLIT_EDGES_SQL = _with(_GRAPH, """
SELECT subject, CASE WHEN retyped = 'biolink:BiologicalProcessOrActivity' THEN 'biolink:associated_with' ELSE predicate END AS predicate,
       object, subject_category, coalesce(retyped, object_category) AS object_category, knowledge_source, source_relationship
FROM (SELECT e.*, CASE WHEN n.category = 'biolink:Disease' AND contains(n.id, ':') THEN CASE
                            WHEN split_part(n.id, ':', 1) = 'GO' THEN 'biolink:BiologicalProcessOrActivity'
                            WHEN split_part(n.id, ':', 1) IN ('HP', 'MP', 'OBA') THEN 'biolink:PhenotypicFeature' END END AS retyped
      FROM graph_edges e JOIN graph_nodes n ON n.id = e.object)""")

_KEY = lambda x: f"upper(regexp_replace({_strip(x)}, '{WHITESPACE_CLASS}+', ' ', 'g'))"
GENE_KEY_SUGGESTIONS_SQL = _with(_BASE[:4] + [UNRESOLVED, ALIASES, ("pairs", """
SELECT DISTINCT upper(gene_symbol) AS symbol, ensembl_id FROM clean_claims WHERE ensembl_id IS NOT NULL"""), ("reasons", """
SELECT 'claims' AS source, key, entrez_id, 'synonym' AS reason
FROM unresolved JOIN (SELECT entrez_id, unnest(synonyms) AS synonym FROM aliases) ON synonym = key WHERE source = 'claims'
UNION SELECT 'claims', key, entrez_id, 'spelling' FROM unresolved JOIN xw_symbol ON damerau_levenshtein(key, symbol) = 1 WHERE source = 'claims'
UNION SELECT 'claims', key, entrez_id, 'accession' FROM unresolved JOIN pairs p ON p.symbol = key JOIN xw_accession USING (ensembl_id) WHERE source = 'claims'
UNION SELECT 'associations', key, entrez_id, 'symbol' FROM unresolved JOIN pairs p ON p.ensembl_id = key JOIN xw_symbol USING (symbol) WHERE source = 'associations'""")],
    """
SELECT source, key, 'NCBIGene:' || entrez_id AS gene_id, list_sort(list(reason)) AS reasons, any_value(n) AS n
FROM reasons JOIN unresolved USING (source, key) GROUP BY ALL""")
DISEASE_MATCH_CANDIDATES_SQL = _with(_GRAPH + [UNLABELED, ("unmapped", "SELECT source_id FROM norm_report WHERE status = 'unmapped'"), ("found", f"""
SELECT curie AS source_id, unnest(mondo_ids) AS mondo_id, true AS x, false AS n FROM xref_ambiguous WHERE curie IN (SELECT source_id FROM unmapped)
UNION ALL SELECT g.id, l.id, false, true FROM graph_nodes g JOIN onto_labels l ON {_KEY('g.name')} = {_KEY('l.label')}
WHERE g.id IN (SELECT source_id FROM unmapped) AND g.id NOT IN (SELECT id FROM unlabeled_ids)"""),
    ("links", "SELECT DISTINCT object AS disease, subject AS gene FROM graph_edges WHERE knowledge_source = 'OpenTargets'")], """
SELECT source_id, mondo_id, by_xref, by_name, n_genes, shared_genes,
       CASE WHEN n_genes + n_other > 0 THEN shared_genes / (n_genes + n_other - shared_genes) ELSE 0.0::DOUBLE END AS similarity
FROM (SELECT source_id, mondo_id, bool_or(x) AS by_xref, bool_or(n) AS by_name,
             (SELECT count(*) FROM links WHERE disease = source_id) AS n_genes, (SELECT count(*) FROM links WHERE disease = mondo_id) AS n_other,
             (SELECT count(*) FROM links a JOIN links b USING (gene) WHERE a.disease = source_id AND b.disease = mondo_id) AS shared_genes
      FROM found GROUP BY 1, 2)""")
ROW_LINEAGE_SQL = _with(_NORM, f"""
SELECT source, raw_gene, raw_partner, raw_type, outcome, CASE WHEN outcome = 'edge' THEN subject END AS subject,
       CASE WHEN outcome = 'edge' THEN predicate END AS predicate, CASE WHEN outcome = 'edge' THEN object END AS object
FROM (SELECT 'claims' AS source, gene_symbol AS raw_gene, drug_name AS raw_partner, interaction_type AS raw_type,
             CASE WHEN {_missing('gene_symbol')} OR {_missing('drug_name')} THEN 'incomplete' WHEN entrez_id IS NULL THEN 'unknown_gene'
                  WHEN predicate IS NULL THEN 'unmapped_type' ELSE 'edge' END AS outcome,
             'DRUG_NAME:' || {_strip('drug_name')} AS subject, predicate, 'NCBIGene:' || entrez_id AS object
      FROM interaction_claims LEFT JOIN xw_symbol ON symbol = upper({_strip('gene_symbol')})
      LEFT JOIN pm_resolved ON source_relationship = lower(coalesce({_clean('interaction_type')}, 'other/unknown'))
      UNION ALL
      SELECT 'associations', target_id, a.disease_id, NULL,
             CASE WHEN {_missing('target_id')} OR {_missing('a.disease_id')} THEN 'incomplete' WHEN entrez_id IS NULL THEN 'unknown_gene' ELSE 'edge' END,
             'NCBIGene:' || entrez_id, 'biolink:gene_associated_with_condition', coalesce(w.mondo_id, {_curie(_strip('a.disease_id'))})
      FROM disease_associations a LEFT JOIN xw_accession ON ensembl_id = {_strip('target_id')}
      LEFT JOIN rewrites w ON w.source_id = {_curie(_strip('a.disease_id'))})""")
NAME_INDEX_SQL = _with(_GRAPH + [ALIASES, SYNONYMS, ("texts", """
SELECT id, id AS text, 'id' AS kind FROM graph_nodes
UNION ALL SELECT id, name, 'name' FROM graph_nodes
UNION ALL SELECT id, synonym, 'synonym' FROM synonyms
UNION ALL SELECT id, symbol, 'symbol' FROM graph_nodes JOIN xw_symbol ON id = 'NCBIGene:' || entrez_id
UNION ALL SELECT id, ensembl_id, 'accession' FROM graph_nodes JOIN xw_accession ON id = 'NCBIGene:' || entrez_id
UNION ALL SELECT mondo_id, source_id, 'source_id' FROM norm_report WHERE status = 'mapped'""")], f"""
SELECT term, id, category, name, kinds
FROM (SELECT {_KEY('text')} AS term, id, list_sort(list(DISTINCT kind)) AS kinds FROM texts GROUP BY 1, 2) JOIN graph_nodes USING (id) WHERE term <> ''""")
LABEL_HISTORY_SQL = _with(_LABELS + [("one", """
SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY curie, fetched_at ORDER BY status = 'not_found', label, ontology, obsolete, iri) = 1"""),
    ("opened", """
SELECT * FROM one WINDOW w AS (PARTITION BY curie ORDER BY fetched_at)
QUALIFY row_number() OVER w = 1 OR (label, ontology, obsolete, iri, status) IS DISTINCT FROM lag((label, ontology, obsolete, iri, status)) OVER w""")], """
SELECT curie, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY curie ORDER BY fetched_at) AS valid_to, label, ontology, obsolete, iri, status
FROM opened""")

# Query name -> reference SQL.
REFERENCE_SQL = {
    name[: -len("_SQL")].lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
}
