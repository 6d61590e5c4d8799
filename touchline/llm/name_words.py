"""Seed word lists for person name detection. See ``names``."""

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Aisha Alice Amanda Amy Angela Anna Anne Ashley Barbara Carmen Catherine "
    "Chloe Christine Claire Deborah Diana Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane "
    "Jennifer Jessica Julia Karen Kate Kimberly Laura Lauren Linda Lisa Lucy Margaret Maria Marie "
    "Mary Melissa Michelle Nancy Natalie Nicole Olivia Patricia Priya Rachel Rebecca Samantha "
    "Sandra Sarah Sophie Stephanie Susan Ursula",
    (
        "Latin",
        "male",
    ): "Adam Ahmed Andrew Anthony Antonio Benjamin Brian Carlos Charles Chris "
    "Christopher Daniel Dave David Diego Edward Eric Gary George Hans Jacob Jacques James Jason "
    "Javier Jeff Jim Joe John Jonathan Joseph Joshua José Juan Kenneth Kevin Klaus Liam Luis "
    "Matthew Michael Mike Mohammed Nicholas Pablo Patrick Paul Peter Rahul Richard Robert Ryan "
    "Samuel Stefan Stephen Steve Steven Thomas Timothy William",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай "
    "Пётр Сергей",
    ("Greek", "female"): "Αικατερίνη Αναστασία Βασιλική Γεωργία Ελένη Ιωάννα Μαρία",
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

# Common given names that are also ordinary words.
AMBIGUOUS_GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Amber April Crystal Daisy Dawn Faith Grace Hope Joy June May Pat Penny "
    "Rose Ruby Sue",
    (
        "Latin",
        "male",
    ): "Art Ben Bill Bob Chase Don Drew Ed Frank Grant Guy Hunter Jack Mark Max "
    "Miles Ray Rob Tim Will",
}

# Words by their one-letter tag. A word listed under several tags gets the first one.
WORD_CLASSES = {
    "G": " ".join(GIVEN_NAMES.values()),
    # Given names that are far more often used as ordinary words.
    "M": "April June May Will",
    "A": " ".join(AMBIGUOUS_GIVEN_NAMES.values()),
    # Common family names that are also ordinary words.
    "F": "Baker Ball Banks Bell Bird Black Bond Brown Burns Bush Butler Cook Cross Day Field "
    "Fields Fox Gates Gray Green Hall Hill Hunt King Knight Lamb Lane Little Long Love Moon Page "
    "Park Price Rice Sharp Snow Stone Strong Sun Wall Ward Waters Wells White Wolf Wood Young",
    # Honorifics. The next word is treated as a name unless it is a stop word.
    "T": "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra",
    # Roles and greetings. An out-of-vocabulary word after one is treated as a name.
    "R": "Aunt Captain Chancellor Cheers Coach Dear Doctor Governor Hello Hey Hi Judge Lady Lord "
    "Mayor Minister Officer President Professor Secretary Senator Sheriff Sir Thanks Uncle",
    # Words found in the names of places, organisations and products.
    "P": "Abu Adobe Airlines Airport Amazon Arabia Avenue Bay Buenos Cape Castle Church City "
    "College Corp County East Fort Foundation Google Inc Institute Island Kong Lake Las Los Ltd "
    "Microsoft Mount New North Port Puerto Rica Rio River Road Saint San Santa South Sri St Street "
    "United University Valley West",
    # Stop words: function words, common sentence openers and calendar terms.
    "S": "A All An And Are As At But By Can Could Did Do For From Good Great Has Have He Her Here "
    "His How However I If In Is It Its Just Let My No Not Now Of On Or Our Please See She So Sorry "
    "Thank That The There They This To Was We What When Who Why With Would Yes You Your "
    "Am Das Der Die Ein Eine Im El La Le Les Un Una Une Monday Tuesday Wednesday Thursday Friday "
    "Saturday Sunday January February March July August September October November December "
    "Christmas Easter",
}

# Lowercase context cues that, respectively, precede a name, occur within one, follow one, or mark
# the next words as a location or other non-person entity.
NAME_TRIGGER_PHRASES = ["name is", "named"]
SURNAME_PARTICLES = "al bin da de del der di du el ibn la le van von".split()
PERSON_CONTEXT_WORDS = (
    "added asked died explained replied said says told who writes wrote".split()
)
LOCATION_CUE_WORDS = "in near the".split()
