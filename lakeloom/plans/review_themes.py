"""What low-score reviews complain about: themes found by the words people use for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lakeloom import schemas
from lakeloom.functions import is_blank
from lakeloom.operators import share
from lakeloom.plans.reviews import dedup
from lakeloom.sources import load_table

# Words and phrases by theme, in lower case. A star stands for any ending.
THEMES = {
    "crashes": ["crash*", "freez*", "froze*", "hangs", "force close*", "stürzt", "absturz*", "plante*", "se cierra", "вылета*"],
    "slowness": ["slow*", "lag", "lags", "laggy", "loading", "takes forever", "langsam*", "lent", "lente*", "lento*", "тормоз*"],
    "not working": ["stopped working", "not working", "doesn't work*", "does not work*", "won't open", "won't load", "broken", "lädt nicht",
                    "geht nicht", "funktioniert nicht", "ne marche pas", "ne fonctionne pas", "no funciona*", "не работает"],
    "sign-in": ["log in", "login*", "logged out", "sign in", "password*", "account*", "anmeld*", "connexion*", "iniciar sesión", "войти"],
    "adverts": ["ad", "ads", "advert*", "commercials", "werbung*", "pub", "pubs", "publicité*", "anuncio*", "publicidad*", "реклам*"],
    "price": ["price*", "expensive", "subscription*", "refund*", "paywall*", "charged", "teuer", "abo", "trop cher", "abonnement*", "caro", "suscripción*", "подписк*"],
    "lost data": ["lost my", "deleted my", "disappeared", "draft*", "not saved", "gelöscht", "perdu*", "perdí", "borró", "пропал*"],
    "battery and storage": ["battery", "drain*", "overheat*", "storage", "akku*", "batterie*", "batería*", "батаре*"],
    "notifications": ["notification*", "notify", "alerts", "benachrichtig*", "notificaci*", "уведомлени*"],
    "changed features": ["remove", "removed", "bring back", "old version", "dark mode", "redesign*", "alte version", "ancienne version", "versión anterior"],
}


def _mentions(text: Column, phrases: list[str]) -> Column:
    """True if one of the phrases occurs as whole words."""
    words = "|".join(p.replace("*", r"\p{L}*") for p in phrases)
    return text.rlike(rf"(?<!\p{{L}})({words})(?!\p{{L}})")


def low_reviews_by_theme(reviews: DataFrame, themes: dict[str, list[str]] = THEMES) -> DataFrame:
    """Low-score reviews (1 or 2) with the list ``themes`` of all that their text names.

    Each review counts once, however often it was scraped. A text that names no theme is 'other', and a
    missing or blank one 'no text'.
    """
    text = F.translate(F.lower("content"), "’", "'")
    found = F.array_compact(F.array(*[F.when(_mentions(text, phrases), name) for name, phrases in themes.items()]))
    rest = F.array(F.when(F.col("content").isNull() | is_blank("content"), "no text").otherwise("other"))
    return dedup(reviews).where(F.col("score").isin(1, 2)).withColumn("themes", F.when(F.size(found) > 0, found).otherwise(rest))


def theme_report(sorted_reviews: DataFrame, words: int = 5) -> DataFrame:
    """Per theme: its reviews, their share of all low-score reviews, the likes they got, and their most common words.

    Themes with most reviews come first. A review may name several, so shares can add up to more than 1. The
    words have four letters or more; those of 'other' show which themes are still missing.
    """
    named = sorted_reviews.select("content", "thumbs_up_count", F.explode("themes").alias("theme"))
    counts = named.groupBy("theme").agg(F.count(F.lit(1)).alias("reviews"), F.coalesce(F.sum("thumbs_up_count"), F.lit(0)).alias("likes"))
    tokens = F.array_distinct(F.regexp_extract_all(F.lower("content"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    common = named.select("theme", F.explode(tokens).alias("word")).groupBy("theme", "word").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("theme").orderBy(F.desc("n"), "word"))
    common = common.withColumn("place", place).where(F.col("place") <= words).groupBy("theme").agg(
        F.sort_array(F.collect_list(F.struct("place", "word"))).getField("word").alias("words"))
    total = sorted_reviews.agg(F.count(F.lit(1))).scalar()
    return counts.join(common, "theme", "left").select(
        "theme", "reviews", share(F.col("reviews"), total).alias("share"), "likes",
        F.coalesce("words", F.array().cast("array<string>")).alias("words")).orderBy(F.desc("reviews"), "theme")


def run_reviews_themes(spark: SparkSession, root: str) -> DataFrame:
    return theme_report(low_reviews_by_theme(load_table(spark, root, "app_reviews").select(*schemas.APP_REVIEWS.names)))
