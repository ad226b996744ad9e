"""Word lists and alphabets for name detection and surrogate generation."""

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Hannah Isabel Jennifer "
        "Jessica Julia Laura Linda Lucía Maria Marie Mary Monika Olivia Sarah Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Andreas Carlos Charles Daniel David Diego François Jacques James Javier John José Joseph "
        "Juan Klaus Lukas Michael Miguel Paul Peter Pierre Richard Robert Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
    ("arabic", "female"): "خديجة زينب سارة عائشة فاطمة ليلى مريم ياسمين".split(),
    ("arabic", "male"): "إبراهيم أحمد حسين خالد محمد محمود مصطفى يوسف".split(),
    ("han", "female"): list("丽娜娟婷敏燕玲秀芳英莉静"),
    ("han", "male"): list("伟军刚勇强斌杰浩涛磊辉鹏"),
}

# Syllable templates and endings for generating more names once the lists above are exhausted.
SYLLABLES = {"latin": "ta", "cyrillic": "та", "greek": "τα", "arabic": "بت"}
GIVEN_ENDINGS = {
    ("latin", "female"): "a",
    ("latin", "male"): "o",
    ("cyrillic", "female"): "а",
    ("greek", "female"): "α",
    ("greek", "male"): "ος",
    ("arabic", "female"): "ة",
}

# Any stem and ending combine into a plausible family name in Latin script.
FAMILY_STEMS = (
    "ald ash bar brad brook carl clay cran dun fair gar hal hart kings lang mar nor oak pem red "
    "sher stan thorn wake war whit win"
).split()
FAMILY_ENDINGS = (
    "bury by combe croft dale den field ford ham ley more ton well wick wood".split()
)

# Common single-character surnames, which precede the given name.
SURNAMES = {
    "han": "王李张張刘劉陈陳杨楊黄黃赵趙吴吳周徐孙孫马馬朱胡郭何林罗羅高郑鄭梁谢謝宋唐韩韓冯邓曹彭",
    "hangul": "김이박최정강조윤장임한오서신권황안송",
}

# Titles (before a name) and honorifics (after a name), by the gender they indicate.
TITLES = {
    "female": (
        "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta госпожа الدكتورة السيدة גברת श्रीमती"
    ).split(),
    "male": "Herr Monsieur Mr Señor Sr господин الدكتور السيد מר श्री".split(),
    None: "Dr Prof Professor".split(),
}
ABBREVIATIONS = "Dr Mlle Mme Mr Mrs Ms Prof Sr Sra Srta".split()
HONORIFICS = {
    "female": ["女士", "小姐"],
    "male": ["先生"],
    None: ["博士", "教授", "医生", "老师"],
}

# Chinese phrases that introduce a name.
INTRODUCTIONS = ["我叫", "他叫", "她叫", "名叫", "名字是", "姓名："]

# Lowercase words inside a name.
PARTICLES = "al bin da de del der di du ibn la van von بن بنت".split()

# Frequently capitalised stop words, for corpora too small to rule them out as names by frequency.
FUNCTION_WORDS = (
    "about after all also an and as ask at because before but by call contact dear for from he "
    "hello her here hi his how however if in it its later meet my no not now of on once or our "
    "please she since so some thanks that the their then there these they this those to today "
    "tomorrow we what when where which while who why with yes yesterday you your "
    "monday tuesday wednesday thursday friday saturday sunday "
    "aber das der die ein eine er es ich liebe lieber mit sie und wir "
    "avec cher chère dans elle et il je la le les mais nous pour un une "
    "con el ella en las los para pero por una "
    "أن إلى على عن في قال قالت كان مع من"
).split()

# Words that end the name of a place, organisation or document.
NON_PERSON_NOUNS = (
    "airport avenue city county island lake river road square station street "
    "association bank college company corporation foundation gmbh hospital inc institute ltd "
    "school society university act agreement copyright licence license version"
).split()

# Family name suffixes that indicate gender.
GENDERED_ENDINGS = (
    "dóttir ová ska ski son ев ева ин ина ов ова ская ский ης ος ου".split()
)

# Each character is replaced from the alphabet of the first matching class, ignoring case. Vowels
# map to vowels to keep surrogates pronounceable.
ALPHABETS = {
    r"\p{Nd}": "0123456789",
    r"[aeiouà-æè-ïò-öù-ü]": "aeiou",
    r"[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    r"[αεηιουωάέήίόύώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδθκλμνπρστφχ",
    r"\p{IsArabic}": "بتجحدرسصعفقكلمنه",
    r"\p{IsHebrew}": "בגדהזחטלמסעקרשת",
    r"\p{IsDevanagari}": "कगचजटतदनपबमयरलवस",
    r"\p{IsHan}": "一中人大天山川文日月木林水田石金",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソ",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{L}": "bcdfghjklmnprstvwz",
}

# In secrets, non-alphanumeric characters are replaced too.
SECRET_SYMBOLS = {"[-_]": "-_", "(?s).": "!#$%&*+?@^~"}
