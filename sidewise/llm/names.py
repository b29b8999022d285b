"""Alphabets, common names and honorifics for the scripts supported by person name detection."""

from typing import NamedTuple

FEMALE = "female_name"
MALE = "male_name"
GIVEN = "given_name"
FAMILY = "family_name"


class Script(NamedTuple):
    """An alphabet with common names and typical name suffixes by kind, all lowercase.

    ``feminine`` maps masculine family name suffixes to their feminine forms.
    """

    vowels: str
    consonants: str
    names: dict[str, list[str]]
    endings: dict[str, list[str]]
    feminine: dict[str, str]


LATIN = Script(
    "aeiou",
    "bcdfghjklmnprstvwz",
    {
        FEMALE: """alice ana anna barbara camille carmen claire claudia elena elizabeth emily emma
            isabel jane jennifer julia laura linda lucía maria maría marie mary monika nathalie
            olivia patricia petra sabine sarah sofía sophie susan""".split(),
        MALE: """andreas antonio carlos charles daniel david diego françois george hans jacques
            james javier john josé joseph juan jürgen klaus louis luis michael michel miguel pablo
            paul peter pierre richard robert stefan thomas william""".split(),
        FAMILY: """becker brown davis dubois fernández fischer garcía gonzález johnson jones lópez
            miller moreau müller rodríguez schmidt schneider smith taylor weber wilson""".split(),
    },
    {
        FEMALE: ["a", "ia", "ina", "ella", "ette"],
        MALE: ["o", "us", "ert", "an", "ik"],
        FAMILY: ["erson", "emann", "ez", "ier", "ington"],
    },
    {},
)
GREEK = Script(
    "αεηιουω",
    "βγδζθκλμνπρστφχ",
    {
        FEMALE: "άννα γεωργία δήμητρα ειρήνη ελένη κατερίνα μαρία σοφία".split(),
        MALE: "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος πέτρος χρήστος".split(),
        FAMILY: "γεωργόπουλος νικολόπουλος παπαδόπουλος πετρόπουλος".split(),
    },
    {FEMALE: ["ία", "ίνα"], MALE: ["ης", "ος"], FAMILY: ["όπουλος"]},
    {"όπουλος": "οπούλου"},
)
CYRILLIC = Script(
    "аеиоу",
    "бвгдзклмнпрстфхш",
    {
        FEMALE: "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
        MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
        FAMILY: "иванов козлов кузнецов лебедев новиков петров попов смирнов соколов".split(),
    },
    {
        FEMALE: ["ина", "ия", "ана"],
        MALE: ["ей", "ий", "имир"],
        FAMILY: ["ов", "ев", "ин"],
    },
    {"ов": "ова", "ев": "ева", "ин": "ина", "ский": "ская"},
)

# Maps each known given name to its kind (FEMALE or MALE).
GIVEN_NAMES = {
    name: kind
    for script in (LATIN, GREEK, CYRILLIC)
    for kind in (FEMALE, MALE)
    for name in script.names[kind]
}

# Maps each honorific to the kind of given name that follows it.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra Κυρία Госпожа".split(), FEMALE
    ),
    **dict.fromkeys("Mr Sir Herr Monsieur Señor Sr Κύριος Господин".split(), MALE),
    **dict.fromkeys("Dr Prof".split(), GIVEN),
}


def detect_script(letter: str) -> Script | None:
    """Return a letter's script based on its Unicode block, or None if unsupported."""
    if letter < "ɐ" or "Ḁ" <= letter < "ἀ":
        return LATIN
    if "Ͱ" <= letter < "԰":
        return GREEK if letter < "Ѐ" else CYRILLIC
    return None


def base_form(family_name: str) -> str:
    """Normalise a lowercase family name to its masculine form, so that relatives share it."""
    suffix_map = (detect_script(family_name[0]) or LATIN).feminine
    return _replace_suffix(
        family_name, {feminine: masculine for masculine, feminine in suffix_map.items()}
    )


def feminine_form(family_name: str) -> str:
    """Return the feminine form of a lowercase family name."""
    return _replace_suffix(
        family_name, (detect_script(family_name[0]) or LATIN).feminine
    )


def _replace_suffix(name: str, suffix_map: dict[str, str]) -> str:
    candidates = (
        name.removesuffix(old) + new
        for old, new in suffix_map.items()
        if name.endswith(old)
    )
    return next(candidates, name)
