"""What the messages advertise: prices per product and channel, and adverts copied between channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.functions.text import WHITE_SPACE, ZERO_WIDTH, composed

PRODUCTS = ("cream", "serum", "lotion", "syrup", "vitamin", "tablets", "capsules", "drops")

# A number, plain or with commas before each group of three, perhaps with decimals, then the currency.
PRICE = (r"(?i)(?<![0-9,.])((?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?)" + WHITE_SPACE + r"*(?:ETB|birr|ብር)")


def price_offers(messages: DataFrame, products: tuple[str, ...] = PRODUCTS) -> DataFrame:
    """One row (product, channel, price) for each product named between a price and the one before it.

    A product is named when it occurs in any case, also inside a word.
    """
    prices = F.regexp_extract_all("message", F.lit(PRICE), F.lit(1))
    # Text number i stands right before price number i; the text after the last price has none.
    pairs = messages.select("channel", F.explode(F.arrays_zip(prices.alias("price"), F.split("message", PRICE).alias("text"))).alias("p"))
    named = F.filter(F.array(*map(F.lit, products)), lambda product: F.contains(F.lower(F.col("p")["text"]), product))
    price = F.regexp_replace(F.col("p")["price"], ",", "").cast("double")
    return pairs.where(F.col("p")["price"].isNotNull()).select(F.explode(named).alias("product"), "channel", price.alias("price"))


def compare_prices(messages: DataFrame, products: tuple[str, ...] = PRODUCTS) -> DataFrame:
    """Per product and channel: the number of offers and their lowest, median and highest price."""
    return price_offers(messages, products).groupBy("product", "channel").agg(
        F.count("*").alias("offers"), F.min("price").alias("lowest"),
        F.percentile("price", F.lit(0.5)).alias("median"), F.max("price").alias("highest"))


def advert_text(text) -> Column:
    """The text as adverts are compared: composed, without zero-width characters, lower case, single inner spaces."""
    plain = F.lower(F.regexp_replace(composed(text), ZERO_WIDTH, ""))
    return F.trim(F.regexp_replace(plain, WHITE_SPACE + "+", " "))


def copied_adverts(messages: DataFrame) -> DataFrame:
    """Per advert that two or more channels post: its first message, channels and messages.

    Texts travel as their SHA-256. Messages are summed up per advert and channel first, so an
    advert posted a million times is a few rows when its channels are counted.
    """
    texts = messages.select("id", "date", "channel", advert_text("message").alias("text")).where("text <> ''")
    # The earliest message is the smallest struct; a message without a date comes after those with one.
    message = F.struct(F.col("date").isNull().alias("undated"), "date", "id", "channel")
    per_channel = texts.groupBy(F.sha2("text", 256).alias("advert"), "channel").agg(
        F.min(message).alias("first"), F.count("*").alias("messages"))
    adverts = per_channel.groupBy("advert").agg(
        F.min("first").alias("first"), F.count("channel").alias("channels"), F.sum("messages").alias("messages"))
    return adverts.where("channels >= 2").select(
        F.col("first")["id"].alias("first_message_id"), F.col("first")["channel"].alias("first_channel"),
        F.col("first")["date"].alias("first_date"), "channels", "messages")


BLANK = r"[ \t\x{A0}]"
LETTERS = r"[\p{L}\p{M}\p{Nd}]"
AMOUNT = rf"([0-9]+(?:\.[0-9]+)?){BLANK}*(mg|mcg|g|ml|iu|tabs)"
# The words in front belong to the match, so those of one strength are never taken for the next one's product.
NAMED = rf"(?:(?<!{LETTERS})\p{{L}}{LETTERS}*+{BLANK}++)*+(?<={BLANK}){AMOUNT}(?!{LETTERS})"


def product_catalogue(messages: DataFrame) -> DataFrame:
    """Products that messages name with a strength or pack size, with their messages, channels, first and last date.

    A strength is a number after a blank and one of six units ('250 mg', '10tabs'); the product is the unbroken
    sequence of words before it, each beginning with a letter. Case, normal form, zero-width characters and the
    kind and number of blanks don't matter. Each row of ``messages`` counts once for a product and strength.
    """
    text = F.lower(composed(F.regexp_replace("message", ZERO_WIDTH, "")))
    named = messages.select("channel", "date", F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all(text, F.lit(NAMED), F.lit(0)), _name_and_strength))).alias("offer")).where("offer.product <> ''")
    # A channel's offers are counted first, so no product's messages have to meet.
    by_channel = named.groupBy("offer.product", "offer.strength", "channel").agg(
        F.count("*").alias("messages"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return by_channel.groupBy("product", "strength").agg(
        F.sum("messages").alias("messages"), F.count("channel").alias("channels"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def _name_and_strength(found: Column) -> Column:
    part = lambda i: F.regexp_extract(found, rf"^(?:(.*){BLANK})?{AMOUNT}$", i)
    return F.struct(F.trim(F.regexp_replace(part(1), f"{BLANK}+", " ")).alias("product"), F.concat(part(2), part(3)).alias("strength"))
