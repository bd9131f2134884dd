"""Synthetic site names used to train the default URL model, grouped by topic."""

# Gambling, pornography, rogue pharmacies, scams, piracy, advertising networks and link farms.
BLOCKED_PHRASES = (
    "online casino bonus",
    "casino slots jackpot",
    "lucky spin casino",
    "poker bets win",
    "sports betting odds",
    "bet and win",
    "roulette blackjack slots",
    "lottery jackpot winner",
    "free spins bonus",
    "best bets gambling",
    "adult videos xxx",
    "free porn tube",
    "hot sex cams",
    "adult dating hookup",
    "nude escort girls",
    "xxx porn clips",
    "cheap viagra pills",
    "diet pills discount",
    "cialis no prescription",
    "cheap meds pharma",
    "payday loans instant cash",
    "get rich quick",
    "claim your prize",
    "crypto giveaway profit",
    "replica watches cheap",
    "warez crack keygen",
    "pirate torrent download",
    "ads click tracker",
    "popup ads banner",
    "ad track pixel",
    "affiliate clicks traffic",
    "buy backlinks seo",
    "spam link farm",
    "bulk spam mailer",
    "buy followers likes",
)

# News, education, government, health, software, culture, commerce and lifestyle.
ALLOWED_PHRASES = (
    "daily world news",
    "local news archive",
    "weather report",
    "sports results",
    "business journal",
    "city public library",
    "state university research",
    "school of science",
    "online course lessons",
    "free encyclopedia wiki",
    "history museum",
    "english dictionary",
    "mathematics papers",
    "county council services",
    "government statistics office",
    "essex sussex middlesex",
    "hospital health advice",
    "medical therapist directory",
    "breast cancer support",
    "open source software",
    "developer docs guide",
    "experts exchange forum",
    "data analysis",
    "release notes download",
    "help center questions",
    "book reviews",
    "classic music theatre",
    "art gallery",
    "film festival videos",
    "alphabet games",
    "garden and home",
    "cooking recipes",
    "travel guide maps",
    "winter hiking club",
    "family diary",
    "company about contact",
    "better jobs careers",
    "hardware shop products",
    "roads and bridges",
    "community magazine articles",
    "nature photography",
    "the best of the week",
)
