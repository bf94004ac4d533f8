"""Stop words by language: common articles, prepositions, pronouns and auxiliaries."""

STOP_WORDS = {
    "en": """a about after all also an and any are as at be because been but by can could did do
        does for from had has have he her his how i if in into is it its may more most no not of on
        one only or other our out over she should so some such than that the their them then there
        these they this those to up was we were what when where which while who will with would you
        your""",
    "de": """aber als am an auch auf aus bei bis das dass dem den der des die diese durch ein eine
        einem einen einer er es für hat haben ich ihr im in ist kann mit nach nicht noch nur oder
        sein sich sie sind so über um und von vor war wenn werden wie wir wird zu zum zur""",
    "fr": """à au aux avec ce ces cette comme dans de des du elle en est et être il ils je la le les
        leur mais ne nous on ont ou par pas plus pour que qui sa sans se ses son sont sur tout un
        une vous y""",
    "es": """a al como con cuando de del el en entre es esta este fue ha hay la las le lo los más me
        muy no o para pero por porque que se ser si sin sobre son su sus también un una y ya""",
    "it": """a al alla anche che come con da dei del della di e è gli ha i il in la le lo ma nel non
        per più questo se si sono su un una""",
    "pt": """a ao as com como da das de do dos e é em foi mais mas na não no o os ou para pela pelo
        por que se seu sua um uma""",
    "nl": """aan als bij dat de die dit door een en er het hij ik in is maar met naar niet of om ook
        op te uit van voor was wordt ze zijn""",
    "ru": """а бы был была было в во все для до его если же за и из или к как на не но о он она они
        от по при с со так то у что это я""",
}

ALL_STOP_WORDS = frozenset(
    word for words in STOP_WORDS.values() for word in words.split()
)
