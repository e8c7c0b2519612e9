"""Stop words, whose density distinguishes prose from lists, menus and keywords."""

# The most common function words in English, German, French and Spanish.
_BY_LANGUAGE = {
    "en": """a about all an and are as at be been but by can for from had has have he her his i if
        in is it its more not of on one or our she so than that the their there they this to was we
        were what when which who will with would you""",
    "de": """aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat
        im in ist mit nach nicht sich sie sind und von war wie wird zu""",
    "fr": """à au avec ce dans de des du elle en est et il la le les mais ne nous ou par pas plus
        pour que qui se son sont sur un une""",
    "es": """al como con de del el en es la las lo los más no o para pero por que se su sus un una
        y""",
}
STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
