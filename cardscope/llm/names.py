"""Common personal names by script and gender, used to detect names and generate synthetic ones."""

from typing import NamedTuple

FEMALE_TITLES = (
    "Mrs Ms Miss Frau Mme Madame Sra Señora Госпожа госпожа Κυρία κυρία".split()
)
MALE_TITLES = "Mr Herr Monsieur Sr Señor Господин господин Κύριος κύριος".split()
NEUTRAL_TITLES = "Dr Prof Mx".split()
# Particles that occur within a full name, and self-introduction phrases that precede one.
PARTICLES = "da de del den der di do dos du la van von".split()
INTRODUCTIONS = [
    "my name is",
    "mein Name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "meu nome é",
    "меня зовут",
]


class NameStyle(NamedTuple):
    """Real names in one category, and the suffix that makes synthetic names resemble them."""

    names: list[str]
    ending: str


class Script(NamedTuple):
    """Name data for a writing system. Family names matching the `feminine` regex use the `female_family` style."""

    name: str
    consonants: str
    vowels: str
    female: NameStyle
    male: NameStyle
    family: NameStyle
    female_family: NameStyle
    feminine: str


LATIN = Script(
    "Latin",
    consonants="bcdfghjklmnprstvz",
    vowels="aeiou",
    female=NameStyle(
        """Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Fatima Hannah Ingrid Isabel
        Jane Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria María Marie Mary Olivia Patricia Priya Sarah
        Sofia Sophie Susan Ursula""".split(),
        "lina",
    ),
    male=NameStyle(
        """Ahmed Andrew Antonio Carlos Charles Daniel David François George Hans Henry Jacques James Javier John José
        Joseph João Juan Klaus Lucas Luis Matthew Michael Miguel Mohammed Paul Pedro Peter Pierre Rahul Richard Robert
        Thomas William Wolfgang""".split(),
        "bert",
    ),
    family=NameStyle(
        """Anderson Becker Bernard Brown Costa Davis Dubois Fernández Fischer García Johnson Jones Laurent López Martin
        Meyer Miller Moreau Müller Oliveira Patel Rossi Santos Schmidt Silva Smith Taylor Weber Williams
        Wilson""".split(),
        "son",
    ),
    female_family=NameStyle(
        "Dvořáková Ivanova Kowalska Nováková Petrova Svobodová Wiśniewska".split(),
        "nova",
    ),
    feminine="(?:ová|ova|ska)$",
)

CYRILLIC = Script(
    "Cyrillic",
    consonants="бвгдзклмнпрст",
    vowels="аеиоу",
    female=NameStyle(
        "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
        "лина",
    ),
    male=NameStyle(
        "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей".split(),
        "слав",
    ),
    family=NameStyle(
        "Волков Иванов Козлов Кузнецов Лебедев Морозов Петров Попов Смирнов Соколов".split(),
        "нов",
    ),
    female_family=NameStyle(
        "Волкова Иванова Козлова Кузнецова Лебедева Морозова Петрова Попова Смирнова Соколова".split(),
        "нова",
    ),
    feminine="(?:ва|на|ая)$",
)

GREEK = Script(
    "Greek",
    consonants="βγδκλμνπρτ",
    vowels="αειο",
    female=NameStyle(
        "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(), "λίνα"
    ),
    male=NameStyle(
        "Γεώργιος Γιώργος Δημήτρης Ιωάννης Κωνσταντίνος Νίκος Παναγιώτης Χρήστος".split(),
        "τίνος",
    ),
    family=NameStyle(
        "Βλάχος Καραγιάννης Μακρής Παπαδάκης Παπαδόπουλος Παππάς".split(), "δάκης"
    ),
    female_family=NameStyle(
        "Βλάχου Καραγιάννη Μακρή Παπαδάκη Παπαδοπούλου Παππά".split(), "δάκη"
    ),
    feminine="[^ς]$",
)

SCRIPTS = (LATIN, CYRILLIC, GREEK)
FEMALE_NAMES = [name for script in SCRIPTS for name in script.female.names]
MALE_NAMES = [name for script in SCRIPTS for name in script.male.names]
