"""Term extraction and generalisation.

A term is a lowercased run of letters and digits. A text's terms also include all of their
generalisations (hypernyms), so corpus statistics can show whether a broader term is safe to use.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import is_run_start
from rollbook.llm.words import ASCII_NON_ALPHANUMERIC, split_words

TERM = re.compile(r"[^\W_]+")

# English terms for the most common quasi-identifiers, grouped by broader term.
_TERMS_BY_CATEGORY = {
    "illness": "addiction allergy arthritis asthma cancer diabetes disorder epilepsy infection",
    "cancer": "carcinoma leukaemia leukemia lymphoma melanoma sarcoma",
    "infection": "chlamydia hepatitis herpes hiv malaria syphilis tuberculosis",
    "disorder": "anorexia autism bulimia dementia depression schizophrenia",
    "treatment": "chemotherapy dialysis insulin methadone psychotherapy transplant",
    "worker": "artist clerk clinician engineer farmer jurist official pilot scientist teacher",
    "clinician": "cardiologist dentist midwife nurse oncologist pharmacist psychiatrist surgeon",
    "jurist": "attorney barrister judge lawyer notary prosecutor solicitor",
    "official": "ambassador councillor governor mayor senator sheriff",
    "artist": "actor dancer musician novelist painter poet sculptor",
    "musician": "cellist drummer guitarist harpist organist pianist singer violinist",
    "believer": "buddhist christian hindu jew muslim sikh",
    "relative": "aunt brother cousin daughter father husband mother sister son uncle widow wife",
    "month": "january february march april june july august september october november december",
}
COMMON_GENERALISATIONS = {
    term: category
    for category, terms in _TERMS_BY_CATEGORY.items()
    for term in terms.split()
}

# Numbers up to this length (years, ages, postal codes) are generalised by masking trailing digits.
_MAX_DIGITS = 6


def generalisations(term: str, hypernyms: Mapping[str, str]) -> list[str]:
    """Return a term followed by its increasingly general forms, e.g. 1987, 198x, 19xx, 1xxx."""
    if term.isdigit() and len(term) <= _MAX_DIGITS and term not in hypernyms:
        return [
            term[:prefix_len].ljust(len(term), "x")
            for prefix_len in range(len(term), 0, -1)
        ]
    chain = [term]
    while (term := hypernyms.get(term)) and term not in chain:
        chain.append(term)
    return chain


def extract_terms(text: str, hypernyms: Mapping[str, str]) -> set[str]:
    """Return the distinct terms in a text, including their generalisations."""
    terms = set(map(str.lower, TERM.findall(text)))
    generalisable = [term for term in terms if term in hypernyms or term.isdigit()]
    return terms.union(*(generalisations(term, hypernyms) for term in generalisable))


class TermTable(NamedTuple):
    """Distinct (text index, term code) pairs, where the codes index into ``terms``."""

    terms: pa.StringArray
    text_numbers: np.ndarray
    codes: np.ndarray


def build_term_table(texts: pa.Array, hypernyms: Mapping[str, str]) -> TermTable:
    """Apply ``extract_terms`` to a batch of texts, processing each distinct word only once."""

    def extract_word_terms(word: str) -> list[str]:
        term = word.lower()
        return (
            [term]
            if word.isalpha() and term not in hypernyms
            else list(extract_terms(word, hypernyms))
        )

    words = split_words(texts, ASCII_NON_ALPHANUMERIC)
    vocabulary = words.vocabulary.view(pa.large_string()).to_numpy(zero_copy_only=False)
    terms_by_word = pa.array(map(extract_word_terms, vocabulary), pa.list_(pa.string()))
    encoded = terms_by_word.values.dictionary_encode()
    by_text = words.spell_out(
        pa.ListArray.from_arrays(terms_by_word.offsets, encoded.indices)
    )
    pairs = np.sort(
        by_text.value_parent_indices().to_numpy() << 32 | by_text.flatten().to_numpy()
    )
    pairs = pairs[is_run_start(pairs)]
    return TermTable(encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF)
