"""Patterns and column expressions for parsing common questions in Portuguese."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All patterns match lowercase, unaccented text. These cover the supported complaint categories.
COMPLAINT_PATTERNS = {
    "limpeza": r"(?:queixas|reclamacoes) de limpeza",
    "manutencao": r"(?:queixas|reclamacoes) de manutencao",
    "checkin": r"(?:queixas|reclamacoes) de check-?in",
}
# All supported metrics: complaint categories and view columns.
METRIC_PATTERNS = {
    **COMPLAINT_PATTERNS,
    "net_revenue": r"receitas? liquidas?|lucros?",
    "gross_revenue": r"faturamentos?|receitas?(?: brutas?)?",
    "margin_pct": r"margem|margens",
    "extra_cost": r"custos?(?: extras?)?",
    "avg_rating": r"notas?|avaliacao|avaliacoes",
    "occupied_days": r"dias ocupados",
    "num_reservations": r"reservas",
}
METRIC_PATTERN = rf"\b({'|'.join(METRIC_PATTERNS.values())})\b"
THRESHOLD_PATTERN = r"\b(abaixo de|acima de|(?:menor|maior)(?:es)? (?:do )?que) (?:r\$ ?)?(-?\d{1,16}(?:[.,]\d{1,2})?)\b"
RANKING_PATTERN = r"\b(?:(\d{1,9}) )?(menores|maiores|piores|melhores)\b"
PERIOD_PATTERN = (
    r"\b(\d{4}-\d\d|(?<=\bano de |\bem )\d{4}|ultimo mes|mes passado|mais recente)\b"
)
WRITE_REQUEST_PATTERN = r"\b(?:apague|exclua|remova|limpe|altere|atualize|insira|apagar|excluir|remover|alterar|atualizar)\b"

# Synonyms mapped to their canonical phrases. Most are words that imply a threshold on a metric.
SHORTHAND_EXPANSIONS = {
    r"\bprejuizos?\b": "receita liquida abaixo de 0",
    r"\bvazi[oa]s?\b": "dias ocupados abaixo de 1",
    r"\bnegativ[oa]s?\b": "abaixo de 0",
    r"\bpositiv[oa]s?\b": "acima de 0",
    r"\bquais sao (?:os|as)\b": "quais",
}

# Words ignored when parsing a question: articles, prepositions, pleasantries and generic ways to ask for a list.
STOP_WORDS = """
    a as o os de da das do dos em na nas no nos com sobre
    oi ola bom dia boa tarde noite por favor obrigado obrigada
    qual quais quem que tem teve tiveram deu deram me mostre liste escreva consulta
    imovel imoveis donos historico situacao tudo dados fechamento fechamentos ano reais
""".split()


def normalize_text(text: Column) -> Column:
    """Lowercase the text, remove accents and collapse whitespace to single spaces."""
    unaccented = F.translate(
        F.regexp_replace(F.lower(text), r"\p{M}", ""), "áàâãéêíóôõúüç", "aaaaeeiooouuc"
    )
    return F.regexp_replace(unaccented, r"(?U)\s++", " ")


def expand_shorthands(normalized_text: Column) -> Column:
    for shorthand, expansion in SHORTHAND_EXPANSIONS.items():
        normalized_text = F.regexp_replace(normalized_text, shorthand, expansion)
    return normalized_text


def extract_first_match(
    normalized_text: Column, pattern: str, group: int = 1
) -> Column:
    """Return a capture group from the first match, or null if there is no match or the group is empty."""
    return F.nullif(F.regexp_extract(normalized_text, pattern, group), F.lit(""))


def remove_first_match(normalized_text: Column, pattern: str) -> Column:
    return F.array_join(F.split(normalized_text, pattern, 2), " ")


def remove_stop_words(normalized_text: Column) -> Column:
    """Remove stop words and punctuation. Names are matched to their mentions in a question in this form."""
    words = F.regexp_extract_all(normalized_text, F.lit(r"([\p{L}\p{N}]++)"))
    return F.array_join(F.filter(words, lambda word: ~word.isin(STOP_WORDS)), " ")
