"""Hand-annotated fictional sentences, with each word of a person's name in brackets."""

import re

ANNOTATED_SENTENCES = [
    "[Kevin] [Johnson] and [Mark] [Thompson] met [Wei] [Zhang] and [Amanda] [Clarke].",
    "The award went to [Oluwaseun] [Adeyemi], who thanked [Ingrid] [Halvorsen].",
    "We spoke with [Ravi] [Krishnamurthy] about the harvest.",
    "According to [Siobhan] O'[Callaghan], the ferry was late.",
    "[Hiroshi] [Tanaka] opened the meeting, and [Yuki] [Nakamura] took the minutes.",
    "A portrait of [Pieter] van der [Meulen] hangs in the hall.",
    "The book is by [Chimamanda] [Okafor] and [Thandiwe] [Mbeki].",
    "Our neighbour [Giuseppe] [Ferraro] grows tomatoes.",
    "[Tyler] [McAllister] scored twice, while [Brandon] [Ortiz]-[Vega] was sent off.",
    "Photo: [Agnieszka] [Kowalczyk]",
    "Please ask Dr. [Nwosu] or Mrs [Featherstone].",
    "Mr [Carpenter] will see you now.",
    "Professor [Lindqvist] disagreed with Judge [Abernathy].",
    "Dear [Leonie], thank you for the flowers.",
    "Hello, my name is [Tobias] and I live upstairs.",
    "[Smith], J. and [Patel], R. found no effect.",
    "See [Yamamoto], K. (2019) and [Brown], T. (2020).",
    "The proof is due to P. [Erdmann] and A. [Renyard].",
    "J. R. [Whitfield] wrote three novels.",
    "[Deborah] K. [Sullivan] signed the lease.",
    "SIGNED BY [JOHN] [SMITH]",
    "PATIENT: [GERALDINE] [HUXTABLE], ROOM FOUR",
    "The witness, [DARNELL] [WASHBURN], was sworn in.",
    "Later [Smith] denied it, and [Zhang] agreed.",
    "[Grace] [Mwangi] and [Frank] [Dubois] run the bakery.",
    "[Megan] [White] lent [Connor] [Baker] her bicycle.",
    "[Sarah] [Fielding]'s letter reached [Tom] [Harrington] on time.",
    "Gestern traf [Jürgen] [Oberholzer] seine Schwester.",
    "Hier soir, [Amélie] [Rousseau] a chanté.",
    "La carta es de [Ximena] [Quiroga].",
    "Вчера [Тимур] [Галиев] приехал домой.",
    "Thanks [John] We agree. We will go.",
    "I told [Anna] Please come early.",
    "[Nguyen] [Thi] [Huong] teaches chemistry.",
    "When [Callum] [Fraser] arrived, the shop was shut.",
    "Yesterday [Bartholomew] lost his keys.",
    # Negative examples: capitalised words that are not person names.
    "The United Nations met in New York on Monday.",
    "She moved from San Francisco to Los Angeles in January.",
    "They live in Buenos Aires, near Lake Titicaca.",
    "Released under the GNU General Public License and the Apache License.",
    "He studied at Stanford University and works on Oxford Street.",
    "Getting Started With Machine Learning",
    "PLEASE READ THE TERMS AND CONDITIONS",
    "Mark the box and send the bill. Will you come in May?",
    "The HTTP API returns JSON. Use the AWS CLI.",
    "Dear Customer, your order has shipped. Best Regards",
    "Vitamin C. Oranges have plenty of it.",
    "The U.S. Senate and the European Commission agreed.",
    "On Tuesday Microsoft released Windows Server.",
    "Der Hund schläft. Das Wetter ist schön.",
    "Merry Christmas and a Happy New Year!",
    "Shares of Goldman Sachs fell.",
]


def plain(sentence: str) -> str:
    return re.sub(r"[\[\]]", "", sentence)


def marked_words(sentence: str) -> list[tuple[str, bool]]:
    """Return a (word, is_name) pair for each word in an annotated sentence."""
    return [
        (word, bool(bracket)) for bracket, word in re.findall(r"(\[?)(\w+)", sentence)
    ]
