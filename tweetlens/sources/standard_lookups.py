"""Default lookup tables for users who supply only a sentiment lexicon."""

import html.entities
import unicodedata

from pyspark.sql import DataFrame

from tweetlens.operators.lookup import Lookup, Lookups
from tweetlens.sources.tables import SCHEMAS
from tweetlens.support.session import create_small_df

# English words that boost, dampen or negate a later word. Cleaning splits words at apostrophes, so
# contractions match only when typed without one.
MODIFIER_WORDS = {
    "booster": "absolutely completely deeply entirely especially extremely highly hugely incredibly more most "
    "particularly quite really remarkably so thoroughly totally truly utterly very",
    "dampener": "almost barely hardly kinda less little marginally occasionally partly scarcely slightly somewhat",
    "negator": "aint arent cannot cant couldnt didnt doesnt dont hasnt havent isnt neither never none nor not "
    "nothing nowhere rarely seldom shouldnt wasnt werent without wont wouldnt",
}

# ASCII transliterations of the lowercase Latin, Cyrillic and Greek letters for which stripping accents is not enough.
TRANSLITERATIONS = (
    "ß=ss æ=ae ð=d ø=o þ=th đ=d ħ=h ı=i ł=l ŋ=ng œ=oe ŧ=t "
    "а=a б=b в=v г=g д=d е=e ж=zh з=z и=i й=i к=k л=l м=m н=n о=o п=p р=r с=s т=t у=u ф=f х=kh ц=ts ч=ch ш=sh "
    "щ=shch ъ= ы=y ь= э=e ю=iu я=ia ё=io ђ=dj є=ie ѕ=dz і=i ї=yi ј=j љ=lj њ=nj ћ=tsh џ=dzh ґ=g "
    "α=a β=b γ=g δ=d ε=e ζ=z η=e θ=th ι=i κ=k λ=l μ=m ν=n ξ=x ο=o π=p ρ=r ς=s σ=s τ=t υ=u φ=ph χ=kh ψ=ps ω=o"
)

# Accents, the Latin, Greek and Cyrillic alphabets, ligatures, full-width letters and mathematical letter styles.
_LETTER_RANGES = (
    range(0x00AA, 0x0530),
    range(0x1E00, 0x2000),
    range(0xFB00, 0xFB07),
    range(0xFF10, 0xFF5B),
    range(0x1D400, 0x1D800),
)


def build_transliteration_map() -> dict[str, str]:
    """Map each letter to its lowercase ASCII transliteration, if any. Combining marks map to an empty string."""
    overrides = dict(entry.split("=") for entry in TRANSLITERATIONS.split())

    def transliterate_letter(letter: str) -> str:
        decomposed = unicodedata.normalize("NFKD", letter).lower()
        unaccented = "".join(
            overrides.get(char, char)
            for char in decomposed
            if not unicodedata.combining(char)
        )
        return overrides.get(letter.lower(), unaccented)

    characters = (chr(code_point) for block in _LETTER_RANGES for code_point in block)
    letters = (
        character
        for character in characters
        if character.isalnum() or unicodedata.combining(character)
    )
    return {
        letter: latin
        for letter in letters
        if (latin := transliterate_letter(letter)).isascii()
    }


def build_standard_lookups(lexicon_df: DataFrame) -> Lookups:
    """Combine a ``token``/``valence`` lexicon with the default HTML5 entity, modifier and transliteration lookups."""

    def build_lookup(name: str, entries: dict[str, str]) -> Lookup:
        lookup_df = create_small_df(
            lexicon_df.sparkSession, list(entries.items()), SCHEMAS[name]
        )
        return Lookup(lookup_df, *lookup_df.columns)

    entities = {
        name.removesuffix(";"): glyph for name, glyph in html.entities.html5.items()
    }
    modifiers = {
        word: kind for kind, words in MODIFIER_WORDS.items() for word in words.split()
    }
    return Lookups(
        entities=build_lookup("html_entities", entities),
        lexicon=Lookup(lexicon_df, "token", "valence"),
        modifiers=build_lookup("modifier_words", modifiers),
        letters=build_lookup("translit_map", build_transliteration_map()),
    )
