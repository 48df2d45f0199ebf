"""Template extraction: tokenize text, replacing numbers, units and names with typed placeholders."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    when,
    zip_with,
)

from playlens.llm.expressions import let

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]++(?:[.,/][0-9]++)*+"
_CAPITALISED_PATTERN = r"^\p{Lu}\p{Ll}"

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, temperature, money and proportion.
UNIT_WORDS = """
    mm cm km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph degree degrees celsius fahrenheit
    cent cents dollar dollars euro euros yen rupee rupees percent
""".split()

# Common English sentence openers, which are not treated as names even when capitalised.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute determine did do does during
    each every find for from given he her his how if in is it its let of on she since so solve
    suppose that the their then there these they this to we what when where which while who why
    with you
""".split()


def _placeholder(token: Column, word: Column) -> Column:
    is_number = F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS)
    is_name = (
        (token != word)
        & token.rlike(_CAPITALISED_PATTERN)
        & ~word.isin(SENTENCE_OPENERS)
    )
    placeholder = (
        when(is_number, NUMBER).when(word.isin(UNIT_WORDS), UNIT).when(is_name, NAME)
    )
    return placeholder.otherwise(word)


def parse_template(text: Column) -> Column:
    """Return a struct of two equal-length arrays: the lowercase `words` and their `template`.

    Punctuation, symbols and whitespace are dropped. Names are detected by capitalisation.
    """

    def parse_tokens(tokens: Column) -> Column:
        return let(
            transform(tokens, lambda token: lower(token)),
            lambda words: struct(
                words.alias("words"),
                zip_with(tokens, words, _placeholder).alias("template"),
            ),
        )

    return let(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), parse_tokens)


def is_slot(template_token: Column) -> Column:
    return template_token.isin(NUMBER, UNIT, NAME)
