"""Stop words, whose frequency distinguishes prose from lists, labels and keyword spam."""

# Frequent articles, pronouns, prepositions, conjunctions and auxiliaries of each language.
STOP_WORDS_BY_LANGUAGE = {
    "en": """a about after all an and are as at be been but by can for from had has have he her his
        if in is it its not of on or she that the their they this to was we were which will with
        you""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einen er es für
        hat ich im in ist mit nach nicht noch oder sich sie sind und von war wie wird zu""",
    "es": """al como con de del el en es esta este fue ha la las le lo los más no o para pero por
        que se sin sobre son su sus un una y""",
    "fr": """à au aux avec ce cette dans de des du elle en est et il la le les mais ne nous on ou
        par pas plus pour que qui se son sont sur un une vous""",
}
STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
