"""A small table of labelled addresses to fit :mod:`tidewater.llm.url_filter` to.

All addresses are made up.  Both lists mix the same kinds of subdomains,
paths and endings, so that only the words tell them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Gambling, medicine and loan spam, adult pages, link farms, trackers and cracked software.
BLOCKED = """
https://www.lucky-casino.example.com/en/slots/12.html
http://casinobonus.example.net/de/4411?page=2
https://m.casino-spins.example.org/fr/88/
http://grand-casino-live.example.com/en/7310
https://blog.win-big-casino.example.net/es/22#top
https://online-poker-win.example.com/en/901.html
http://www.jackpot-win.example.org/play/310
https://bet-today.example.com/en/5120/
http://sports-bets.example.net/fr/77?ref=home
https://m.best-bets.example.org/de/1920.html
http://free-spins-bets.example.com/en/66
https://www.free-bet-club.example.net/es/3008
http://cheap-viagra.example.com/en/order/17
https://pills-online.example.org/de/2204.html
http://www.buy-pills-now.example.net/en/915?page=1
https://discount-pills.example.com/fr/4102/
http://m.cheap-meds.example.org/es/58#top
https://cheap-replica-watches.example.com/en/730
http://no-prescription-pharma.example.net/en/6123.html
https://payday-loan-fast.example.com/en/45/
http://www.cheap-loans.example.org/de/812
https://instant-credit-cash.example.net/fr/3391?ref=x
http://adult-video.example.com/en/2210
https://www.adult-chat.example.net/de/75.html
http://m.xxx-adult.example.org/en/640/
https://hot-adult-cams.example.com/es/1833#top
http://sexy-girls-live.example.net/fr/902
https://blog.porn-xxx-clips.example.org/en/38?page=4
http://spam-links.example.com/en/5540.html
https://www.link-farm.example.net/en/13/
http://seo-spam-pages.example.org/de/7001
https://backlink-farm.example.com/fr/260?ref=feed
http://m.article-farm-seo.example.net/es/4419
https://ads-click.example.com/en/track/92
http://www.ads-server.example.org/de/3107.html
https://track-ads.example.net/fr/811/
http://pixel-track.example.com/en/29?utm_source=mail
https://banner-ads-popup.example.org/es/1502#top
http://clicktrack.example.net/en/6630
https://free-crack-keygen.example.com/en/407.html
http://www.warez-download.example.org/de/5190/
https://full-cracked-games.example.net/fr/71
http://free-iphone-winner.example.com/en/claim/3
https://www.prize-win-now.example.org/es/2840?page=2
http://miracle-diet-pills.example.net/en/166.html
https://m.weight-loss-cheap.example.com/de/990
http://get-rich-quick.example.org/en/8204/
https://crypto-doubler-free.example.net/fr/315#top
"""

#: News, schools, shops, software, health, travel and personal pages.
ALLOWED = """
https://www.morning-news.example.com/en/politics/12.html
http://citylibrary.example.net/de/4411?page=2
https://m.weather-report.example.org/fr/88/
http://history-museum.example.com/en/7310
https://blog.garden-diary.example.net/es/22#top
https://mathlessons.example.com/en/901.html
http://www.riverside-school.example.org/about/310
https://train-times.example.com/en/5120/
http://football-results.example.net/fr/77?ref=home
https://m.hill-walkers.example.org/de/1920.html
http://openmaps.example.com/en/66
https://www.bread-recipes.example.net/es/3008
http://childrens-hospital.example.com/en/visit/17
https://medicine-journal.example.org/de/2204.html
http://www.bookshop-corner.example.net/en/915?page=1
https://bicycle-repair.example.com/fr/4102/
http://m.old-photographs.example.org/es/58#top
https://watchmakers-guild.example.com/en/730
http://pharmacy-college.example.net/en/6123.html
https://savings-bank-advice.example.com/en/45/
http://www.town-council.example.org/de/812
https://tax-office-forms.example.net/fr/3391?ref=x
http://film-festival.example.com/en/2210
https://www.evening-courses.example.net/de/75.html
http://m.bird-watching.example.org/en/640/
https://chamber-music.example.com/es/1833#top
http://language-exchange.example.net/fr/902
https://blog.kernel-notes.example.org/en/38?page=4
http://sailing-club.example.com/en/5540.html
https://www.organic-farmers.example.net/en/13/
http://physics-lectures.example.org/de/7001
https://translation-tools.example.com/fr/260?ref=feed
http://m.neighbourhood-forum.example.net/es/4419
https://athletics-union.example.com/en/events/92
http://www.software-manual.example.org/de/3107.html
https://database-guide.example.net/fr/811/
http://podcast-archive.example.com/en/29?utm_source=mail
https://theatre-tickets.example.org/es/1502#top
http://astronomy-pictures.example.net/en/6630
https://open-source-games.example.com/en/407.html
http://www.download-manuals.example.org/de/5190/
https://chess-problems.example.net/fr/71
http://national-lottery-fund-grants.example.com/en/report/3
https://www.science-prize.example.org/es/2840?page=2
http://healthy-cooking.example.net/en/166.html
https://m.running-shoes.example.com/de/990
http://economics-review.example.org/en/8204/
https://cryptography-course.example.net/fr/315#top
https://thelantern.example.com/en/1204
http://www.northernshore.example.net/fr/87.html
https://blog.atherton.example.org/en/3391/
http://m.stonebridge.example.com/de/640#top
https://thornhill.example.net/es/5513?page=2
http://www.inanewland.example.org/en/28
https://whethering.example.com/en/971.html
http://blog.rationale.example.net/fr/4060/
https://m.thestation.example.org/de/19
http://www.heretothere.example.com/en/7725?utm_source=feed
https://thimble.example.net/en/366
http://anderson.example.org/es/2187.html
"""


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url`` and ``blocked`` of every address above."""

    def listed(text: str, blocked: bool) -> DataFrame:
        urls = F.explode(F.split(F.lit(text.strip()), "\n"))
        return spark.range(1).select(urls.alias("url"), F.lit(blocked).alias("blocked"))

    return listed(BLOCKED, True).unionByName(listed(ALLOWED, False))
