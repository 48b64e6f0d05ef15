"""Default word lists for the text operators."""

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can for from had has have he her his i
    if in into is it its more no not of on one or our she so than that the their there they this to
    was we were what when which who will with would you

    aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es
    für hat ich im in ist mit nach nicht noch nur oder sich sie sind so um und von war wie wir wird
    zu zum zur

    à au aux avec ce ces cette dans de des du elle en est et il ils je la le les mais ne nous on ou
    par pas plus pour que qui sa se ses son sont sur un une vous

    a al como con de del el en es esta este fue ha la las le lo los más no o para pero por que se
    sin su sus un una y ya
    """.split())

# Second-person pronouns in the same languages, excluding any that are articles in one of them.
SECOND_PERSON = frozenset("""
    u ur you you're your yours yourself yourselves
    dein deine dich dir euch euer
    tes toi ton tu vos votre vous
    contigo tú tus usted ustedes vosotros
    """.split())

# Common insults and profanity in the same languages, used to seed a learned lexicon.
INSULTS = frozenset("""
    asshole bastard bitch cretin dumbass fuck fucking idiot idiots imbecile jackass moron morons
    scumbag shit stupid
    arschloch dummkopf schwachkopf trottel vollidiot
    abruti connard crétin imbécile salaud
    cabrón estúpido gilipollas idiota imbécil
    """.split())

# Site navigation labels, matched against whole lines.
NAVIGATION_LINES = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Legal and technical boilerplate phrases that sites repeat on every page.
NOTICE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "copyright (c)",
    "copyright ©",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "spdx-license-identifier",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
