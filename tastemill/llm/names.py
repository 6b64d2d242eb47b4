"""Alphabets, names and titles by script and gender, for detecting person names and generating pseudonyms."""

import unicodedata
from typing import NamedTuple

FEMALE, MALE = "female", "male"


class Script(NamedTuple):
    """A script's lowercase letters, with common given names and family name suffixes by gender."""

    consonants: str
    vowels: str
    given_names: dict[str, list[str]]
    family_endings: dict[str, tuple[str, ...]]

    @property
    def letters(self) -> str:
        return "".join(sorted(self.consonants + self.vowels))


# Given names that are also common words are excluded. Suffixes at the same index are gendered forms of one family name.
SCRIPTS = {
    "LATIN": Script(
        "bcdfghjklmnpqrstvwxyz",
        "aeiou",
        {
            FEMALE: """alice anna barbara camille carmen claudia elena elizabeth emily emma fatima hannah isabel
                jane jennifer jessica julia laura linda lucia margaret maria marie mary monika nathalie olivia
                patricia priya sabine sarah sofia sophie susan ursula""".split(),
            MALE: """ahmed andreas antonio carlos charles daniel david george hans jacques james javier john jose
                joseph juan klaus luis manuel marco matthew michael miguel mohammed nicolas paul pedro peter
                philippe pierre richard robert stefan thomas william""".split(),
        },
        {FEMALE: ("ska", "cka"), MALE: ("ski", "cki")},
    ),
    "CYRILLIC": Script(
        "бвгджзклмнпрстфхцчш",
        "аеиоуя",
        {
            FEMALE: "анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна".split(),
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
        },
        {FEMALE: ("ова", "ева", "ина", "ская"), MALE: ("ов", "ев", "ин", "ский")},
    ),
    "GREEK": Script(
        "βγδζθκλμνξπρτφχψ",
        "αεηιουω",
        {
            FEMALE: "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία".split(),
            MALE: "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης".split(),
        },
        {FEMALE: ("οπούλου", "άκη", "ίδου"), MALE: ("όπουλος", "άκης", "ίδης")},
    ),
}
TITLES = (
    "Dr",
    "Frau",
    "Herr",
    "Miss",
    "Mlle",
    "Mme",
    "Mr",
    "Mrs",
    "Ms",
    "Prof",
    "Sr",
    "Sra",
    "Srta",
    "г-жа",
    "г-н",
)


def detect_script(letter: str) -> Script | None:
    return SCRIPTS.get(unicodedata.name(letter, "").partition(" ")[0])
