"""Language rules and fixed settings shared by the whole library.

Every value here is data, not logic: the character sets deleted by each
cleaning profile, the letter rules of the Armenian phonetic profile, the
whitespace class, and the special tokens of the model vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Punctuation deleted by the basic and trimmed profiles (20 characters):
# ' ` ( ) , - . : then U+00AB « U+00B4 ´ U+00BB », the Armenian marks
# U+055A to U+055E, U+0589 ։ full stop, U+058A ֊ hyphen, U+2019 ’ and U+2026 ….
STRIP_SET_BASIC = "'`(),-.:«´»՚՛՜՝՞։֊’…"

# The wider set of the digraph and phonetic profiles: the basic set plus ? ! ; " %.
STRIP_SET_WIDE = STRIP_SET_BASIC + '?!;"%'

# Whitespace as Python's str.strip() and re's \s understand it (29 characters):
# tab to carriage return, U+001C to U+001F, space, U+0085, U+00A0, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000. U+200B is not in it.
WS_CLASS = (
    r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
NON_WS_CLASS = WS_CLASS.replace("[", "[^", 1)

# The same 29 characters as a Python string, for NumPy/pandas-side helpers and tests.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Ordered sequence rewrites of the digraph profile: the ligature և to եվ, then ու to ւ.
SEQUENCE_RULES = (("և", "եվ"), ("ու", "ւ"))

# Letter folds of the phonetic profile, applied simultaneously:
# ո→օ, ե→է, ց→ծ, ժ→շ, չ→ճ, ռ→ր; the schwa ը is deleted.
FOLD_FROM = "ոեցժչռ"
FOLD_TO = "օէծշճր"
FOLD_DELETE = "ը"

# Word-final devoicing (off in the preset profiles): բ→պ, դ→տ, գ→կ at the end of a word.
WORD_FINAL_RULES = (("բ", "պ"), ("դ", "տ"), ("գ", "կ"))

# Vocabulary conventions: the word delimiter stands for the space, then the
# unknown and padding tokens are appended; padding doubles as the CTC blank.
WORD_DELIMITER = "|"
UNK_TOKEN = "[UNK]"
PAD_TOKEN = "[PAD]"
SPECIAL_TOKENS = (UNK_TOKEN, PAD_TOKEN)
LABEL_IGNORE = -100

# Metadata columns of a crowd-sourced clip export that the corpus does not need.
METADATA_COLUMNS = (
    "accent", "age", "client_id", "down_votes", "gender", "locale", "segment", "up_votes",
)

TARGET_RATE = 16000


@dataclass(frozen=True)
class Profile:
    """A text-normalisation profile: which steps run, in a fixed order.

    Steps: delete ``strip_chars`` (or matches of ``strip_regex``), lowercase,
    apply ``sequences`` in order, fold letters simultaneously, apply word-final
    rules, collapse whitespace runs, trim. ``drop_blank`` removes rows whose
    cleaned text has no non-whitespace character.
    """

    name: str
    strip_chars: str = STRIP_SET_BASIC
    strip_regex: str | None = None
    lowercase: bool = True
    sequences: tuple[tuple[str, str], ...] = ()
    fold_from: str = ""
    fold_to: str = ""
    fold_delete: str = ""
    word_final: tuple[tuple[str, str], ...] = ()
    collapse_whitespace: bool = False
    trim: bool = False
    drop_blank: bool = False
    merge_train_validation: bool = False
    splits: tuple[str, ...] = field(default=("train", "validation", "test"))


BASIC = Profile("basic", drop_blank=True)
TRIMMED = Profile("trimmed", trim=True, merge_train_validation=True)
DIGRAPH = Profile("digraph", strip_chars=STRIP_SET_WIDE, sequences=SEQUENCE_RULES,
                  merge_train_validation=True)
PHONETIC = Profile("phonetic", strip_chars=STRIP_SET_WIDE, sequences=SEQUENCE_RULES,
                   fold_from=FOLD_FROM, fold_to=FOLD_TO, fold_delete=FOLD_DELETE,
                   collapse_whitespace=True, merge_train_validation=True)

PROFILES = {p.name: p for p in (BASIC, TRIMMED, DIGRAPH, PHONETIC)}


def get_profile(profile: str | Profile) -> Profile:
    """Resolve a preset name or pass a user-defined profile through."""
    if isinstance(profile, Profile):
        return profile
    try:
        return PROFILES[profile]
    except KeyError:
        raise ValueError(f"unknown profile {profile!r}; presets are {sorted(PROFILES)}") from None
