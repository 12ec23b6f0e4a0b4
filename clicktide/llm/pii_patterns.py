"""PII detection patterns (Java regex syntax) and per-script character groups for surrogates."""

OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEXTET = r"[0-9A-Fa-f]{1,4}"
# Boundaries that prevent matching part of a longer number, word, decimal or range.
NUMBER_START = r"(?<!\d[.-])"
NUMBER_END = r"(?!\w|[.-]\d)"

# The label that precedes a secret. It is preserved, and only the value after it is replaced.
SECRET_LABEL = (
    r"(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)[\"']?"
    r"(?: ?= ?[\"']?|: ?[\"']|: ?(?=[^\s\"']{0,255}\d))"
)

# Earlier patterns take precedence when matches overlap.
PATTERNS = {
    "secret": rf"{SECRET_LABEL}[^\s\"']{{5,}}[^\s\"'.,;)]",
    "email": r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
    "access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)|gh[oprsu]_[A-Za-z0-9]{36}(?!\w)",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?(?!\w)",
    "ipv6": (
        rf"(?<!:)(?=[A-Fa-f:]{{0,38}}\d)(?:(?:{HEXTET}:){{7}}{HEXTET}"
        rf"|(?:{HEXTET}:){{1,6}}(?::{HEXTET}){{1,6}})(?![\w:])"
    ),
    "ipv4": rf"(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\w|\.\d)",
    "card": (
        rf"{NUMBER_START}(?:[1-9]\d{{3}}(?:[ -]?\d{{4}}){{3}}"
        rf"|3[47]\d\d[ -]?\d{{6}}[ -]?\d{{5}}){NUMBER_END}"
    ),
    "ssn": rf"{NUMBER_START}\d{{3}}-\d{{2}}-\d{{4}}{NUMBER_END}",
    "phone": (
        rf"{NUMBER_START}(?:(?:\+?1[\s.-]?)?(?:\(\d{{3}}\)\s?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}"
        rf"|\+\d(?:[ .-]?\(?\d\)?){{7,13}}[ .-]?\d){NUMBER_END}"
    ),
}

# Honorifics that precede a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Common given names by script and gender, excluding those that are also ordinary words.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amanda Angela Anna Barbara Carmen Catherine Charlotte Claire Claudia Elena Elizabeth
        Emily Emma Fatima Gabriele Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda
        Lisa Lucía Margaret Maria Marie María Mary Michelle Monika Nathalie Olivia Patricia Priya
        Rachel Sabine Sarah Sophie Susan Ursula
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Andrew Anthony Antonio Brian Carlos Charles Daniel David Edward François George Hans
        Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael
        Miguel Mohammed Nicolas Oliver Pablo Paul Peter Philippe Pierre Rahul Richard Robert Stefan
        Steven Thomas William Wolfgang
    """.split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Surname suffixes that indicate gender.
GENDERED_ENDINGS = "ая ев ева ий ин ина ов ова ής ας η ης ος ου ová ska ski".split()

# Characters are substituted within their group: digits, then vowels and consonants by script.
LOWER_CASE_GROUPS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеиоуыэюяё",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουωάέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
CHARACTER_GROUPS = (
    *LOWER_CASE_GROUPS,
    *(group.upper() for group in LOWER_CASE_GROUPS[1:]),
)
HEX_GROUPS = ("0123456789", "abcdef", "ABCDEF")
# Contiguous letter ranges: Hebrew, Arabic, Devanagari, Thai, Hiragana, Katakana, Han, Hangul.
LETTER_RANGES = (
    (0x05D0, 0x05EA),
    (0x0621, 0x063A),
    (0x0641, 0x064A),
    (0x0915, 0x0939),
    (0x0E01, 0x0E2E),
    (0x3041, 0x3096),
    (0x30A1, 0x30FA),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)
