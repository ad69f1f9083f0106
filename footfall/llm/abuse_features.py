"""Dense feature extraction for toxicity classification. Runs on the executors.

Words are lowercased and leetspeak is mapped back to letters, so ``1D10T`` matches ``idiot``. The
*terms* of a word are the word itself and its prefix stems, which let a lexicon cover inflections
and compounds not seen in training.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.words import GOLDEN_GAMMA, Words, mix64, text_bytes

# Common insults and obscenities in English, German, French and Spanish.
INSULTS = """
    arsehole asshole bastard bitch bullshit cretin cunt dickhead dumbass fuck fucker fucking idiot
    idiots imbecile jackass jerk loser moron morons prick scum scumbag shit slut stupid twat wanker
    whore arschloch depp drecksau hurensohn schlampe trottel vollidiot wichser abruti connard
    connasse crétin enculé imbécile salaud salope cabrón estúpido gilipollas idiota imbécil pendejo
    puta
""".split()
# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself yourselves u ur du dich dir dein deine ihr euch tu toi ton tes vous
    votre tú ti tus usted ustedes vosotros
""".split()
# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

STEM_BYTES = (4, 5, 6, 7, 8)
# A word is a lexicon hit at each threshold that its strongest term meets.
STRENGTH_THRESHOLDS = (0.8, 0.65, 0.5)
# Sliding window size for the peak hit count, which complements hit density. It detects a toxic
# passage in a long text without accumulating scattered hits.
PASSAGE_WORDS = 256

FEATURE_NAMES = (
    *(
        f"{metric}_{threshold}"
        for threshold in STRENGTH_THRESHOLDS
        for metric in ("density", "peak")
    ),
    *("strongest_word", "second_word", "third_word", "insult_density"),
    *("second_person_density", "second_person_proximity"),
    *("capital_rate", "punctuation_rate", "exclamation_rate"),
    *("disguise_rate", "stretch_rate", "spelling_out_rate", "log_words"),
)

_PREFILTER_BITS = 20


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_LETTER = _build_byte_mask(ascii_lowercase) | (np.arange(256) >= 128)
_IS_OBFUSCATION_BYTE = _build_byte_mask("".join(LEETSPEAK_MAP) + "*")
_IS_WORD_BYTE = _IS_LETTER | _build_byte_mask(digits + "".join(LEETSPEAK_MAP))
_DEOBFUSCATION_TABLE = np.array(
    [ord(LEETSPEAK_MAP.get(chr(byte), chr(byte))) for byte in range(256)], "u1"
)
_BYTE_RATE_MASKS = [
    _build_byte_mask(chars) for chars in (ascii_uppercase, punctuation, "!?")
]


@dataclass(frozen=True)
class Lexicon:
    """Sorted ``terms`` and their ``strengths`` in [0, 1], with one column per lexicon version."""

    terms: np.ndarray
    strengths: np.ndarray

    def strongest(self, terms: np.ndarray, versions: np.ndarray) -> np.ndarray:
        """Return the maximum strength for each column of ``terms``, using its lexicon version."""
        # Few terms are in the lexicon, so prefilter on leading hash bits to skip most lookups.
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.terms >> (64 - _PREFILTER_BITS)] = True
        term_idx, word_idx = np.nonzero(prefilter[terms >> (64 - _PREFILTER_BITS)])
        entry_idx = np.searchsorted(self.terms, terms[term_idx, word_idx]).clip(
            max=len(self.terms) - 1
        )
        is_match = self.terms[entry_idx] == terms[term_idx, word_idx]
        max_strengths = np.zeros(terms.shape[1])
        np.maximum.at(
            max_strengths,
            word_idx,
            self.strengths[entry_idx, versions[word_idx]] * is_match,
        )
        return max_strengths


def extract_normalized_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the deobfuscated words and the lowercased bytes they were extracted from."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE.take(data)
    # These UTF-8 lead bytes start punctuation, symbols and emoji of two, three and four bytes.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        positions = np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)
        in_word[positions.clip(max=len(data) - 1)] = False
    # Treat a symbol as a letter only inside a word: "a$$hole", but not "@name" or "cheap$$$".
    symbols = Words.where((data == ord("@")) | (data == ord("$")), data, offsets)
    is_inside = in_word[symbols.starts - 1] & in_word[symbols.ends]
    in_word[(data == ord("@")) | (data == ord("$"))] = is_inside.repeat(
        symbols.ends - symbols.starts
    )
    return Words.where(in_word, _DEOBFUSCATION_TABLE.take(data), offsets), data


def hash_word_terms(words: Words) -> np.ndarray:
    """Hash each word and its stems into one column. Stems longer than the word reuse its hash."""
    word_hashes = words.hashes()
    lengths = words.ends - words.starts
    prefixes = words.leading_bytes(8)
    stem_hashes = (
        np.where(
            lengths >= size,
            mix64((prefixes << (64 - 8 * size)) ^ GOLDEN_GAMMA),
            word_hashes,
        )
        for size in STEM_BYTES
    )
    return np.array([word_hashes, *stem_hashes]).view(np.int64)


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, versions: np.ndarray
) -> np.ndarray:
    """Compute one row of ``FEATURE_NAMES`` per text, using that text's lexicon version."""
    words, lower_bytes = extract_normalized_words(texts)
    text_idx = words.owners()
    terms = hash_word_terms(words)
    word_counts = np.maximum(words.counts, 1)
    strengths = lexicon.strongest(terms, versions[text_idx])
    is_insult = np.isin(terms[0], _INSULT_TERMS)
    is_second_person = np.isin(terms[0], _SECOND_PERSON_TERMS)

    def count_per_text(selected_words: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[selected_words], minlength=len(texts))

    def find_words_containing(byte_mask: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(byte_mask)
        word_idx = np.searchsorted(words.ends, positions, side="right")
        return np.unique(
            word_idx[np.append(words.starts, len(lower_bytes))[word_idx] <= positions]
        )

    def count_peak_hits(hits: np.ndarray) -> np.ndarray:
        positions = hits + text_idx[hits] * PASSAGE_WORDS
        max_counts = np.zeros(len(texts))
        window_counts = np.searchsorted(
            positions, positions + PASSAGE_WORDS
        ) - np.arange(len(hits))
        np.maximum.at(max_counts, text_idx[hits], window_counts)
        return max_counts

    threshold_hits = [
        np.flatnonzero(strengths >= threshold) for threshold in STRENGTH_THRESHOLDS
    ]
    is_letter = _IS_LETTER.take(lower_bytes)
    is_obfuscated = is_letter[:-1] & _IS_OBFUSCATION_BYTE.take(lower_bytes[1:])
    is_elongated = (
        is_letter[2:]
        & (lower_bytes[2:] == lower_bytes[1:-1])
        & (lower_bytes[2:] == lower_bytes[:-2])
    )
    is_single_byte = words.ends - words.starts == 1
    is_spelled_out = (
        is_single_byte[2:]
        & is_single_byte[1:-1]
        & is_single_byte[:-2]
        & (text_idx[2:] == text_idx[:-2])
    )
    columns = [
        *(
            metric
            for hits in threshold_hits
            for metric in (count_per_text(hits) / word_counts, count_peak_hits(hits))
        ),
        *_top_three_strengths(strengths, text_idx, len(texts)),
        count_per_text(is_insult) / word_counts,
        count_per_text(is_second_person) / word_counts,
        _proximity(
            is_insult | (strengths >= STRENGTH_THRESHOLDS[1]),
            is_second_person,
            text_idx,
            len(texts),
        ),
        *_byte_rates(texts),
        count_per_text(find_words_containing(is_obfuscated)) / word_counts,
        count_per_text(find_words_containing(is_elongated)) / word_counts,
        count_per_text(np.flatnonzero(is_spelled_out)) / word_counts,
        np.log(word_counts),
    ]
    return np.column_stack(columns)


def _top_three_strengths(
    strengths: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> np.ndarray:
    hits = np.flatnonzero(strengths)
    hits = hits[np.lexsort((-strengths[hits], text_idx[hits]))]
    rank = np.arange(len(hits)) - np.searchsorted(text_idx[hits], text_idx[hits])
    top_hits = hits[rank < 3]
    top_strengths = np.zeros((3, num_texts))
    top_strengths[rank[rank < 3], text_idx[top_hits]] = strengths[top_hits]
    return top_strengths


def _proximity(
    mask_a: np.ndarray, mask_b: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the inverse minimum word distance between the masks per text; 0 if either is empty."""
    positions = np.flatnonzero(mask_a | mask_b)
    left, right = positions[:-1], positions[1:]
    is_mixed_pair = (mask_a[left] != mask_a[right]) & (
        text_idx[left] == text_idx[right]
    )
    proximity = np.zeros(num_texts)
    np.maximum.at(
        proximity, text_idx[left[is_mixed_pair]], 1 / (right - left)[is_mixed_pair]
    )
    return proximity


def _byte_rates(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = text_bytes(texts)
    match_positions = (np.flatnonzero(mask.take(data)) for mask in _BYTE_RATE_MASKS)
    return [
        np.diff(np.searchsorted(positions, offsets)) / np.diff(offsets)
        for positions in match_positions
    ]


_INSULT_TERMS = hash_word_terms(extract_normalized_words(pa.array(INSULTS))[0])[0]
_SECOND_PERSON_TERMS = hash_word_terms(
    extract_normalized_words(pa.array(SECOND_PERSON))[0]
)[0]
