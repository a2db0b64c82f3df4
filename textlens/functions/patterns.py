"""Regular expressions used by the text functions, in Java syntax.

``(?U)`` makes ``\\w``, ``\\s`` and ``\\d`` Unicode-aware: word characters are
letters and other alphabetic characters, marks, decimal digits, connector
punctuation and joiners; whitespace is the Unicode White_Space property.
Whole-word tests use ``\\b``, which under ``(?U)`` uses the same word
characters as ``\\w`` and compares whole code points.
"""

# Characters the effective cleaning turns into one space each: & ; . , # @ " ! ' and the space.
BLANK = r"""[&;.,#@"!' ]"""

# A standalone u or U, and a hyphen between two word characters. Word boundaries
# (\b) rather than look-behinds: Java's look-behind misreads a letter outside the
# Basic Multilingual Plane, while \b compares whole code points.
NOISE = r"(?U)\b[uU]\b|\b-\b"

# A '#' or '@' with the non-whitespace run that follows it.
TAG_OR_HANDLE = r"(?U)[#@]\S+"
HASHTAG = r"(?U)#\S+"

# A link prefix with the non-whitespace run that follows it.
URL = r"(?U)(?:https?://|ftp://|www\.)\S*"

# Punctuation deleted by the full cleaning: ! " & ' , - . / : ; ? _ `
PUNCT = r"""[!"&',\-./:;?_`]"""

# Emoji code points: regional indicators, pictographs, dingbats and symbols,
# the variation selector U+FE0F and the zero-width joiner U+200D.
EMOJI_CHARS = r"\x{1F1E6}-\x{1F1FF}\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}\x{FE0F}\x{200D}"
EMOJI = f"[{EMOJI_CHARS}]"
EMOJI_RUN = f"[{EMOJI_CHARS}]+"

# Literal replacements of the full cleaning, applied in this order.
LITERAL_REPLACEMENTS = (("<user>", ""), ("@", ""), ("<url>", ""), ("measles", "Measles"), ("“", ""))

# Word forms replaced by a canonical word, whole words only.
VACCINE_FORMS = ("vaccine", "vaccines", "vaccinate", "vaccinated", "vaccination", "vaccinations")
CHILD_FORMS = ("kids", "child", "children")

TOKEN = r"(?U)\S+"
WHITESPACE_RUN = r"(?U)\s+"
WORD = r"(?U)\w[\w']*"
DIGITS_ONLY = r"(?U)^\d+$"
POSSESSIVE_END = r"(?i)'s$"
BLANK_ONLY = r"(?U)^\s*$"
