"""Explicit schemas for the captured input tables and the JSON payloads inside responses.

Nothing is ever inferred: a schema fixes column types for every scan, so a malformed file fails
loudly instead of silently changing types, and Parquet can prune columns from the start.
JSON counters are declared as strings, because remote APIs send both quoted and bare numbers;
they are cast with ``try_cast`` afterwards.
"""


# --- Captured tables -------------------------------------------------------------------------

RESPONSES = (
    "seq bigint, source string, kind string, request_url string, url string, status int, "
    "fetched_at timestamp, meta map<string,string>, body string"
)
REQUESTS = (
    "seq bigint, source string, kind string, url string, page int, meta map<string,string>, "
    "force boolean"
)
RAW_TWEETS = (
    "seq bigint, feed string, search string, id bigint, conversation_id string, user_id bigint, "
    "username string, name string, datestamp string, tweet string, lang string, "
    "hashtags array<string>, is_retweet boolean, lat double, lon double"
)
RAW_SUBMISSIONS = (
    "seq bigint, id string, subreddit string, title string, selftext string, created_utc double, "
    "comments array<struct<id:string,body:string,created_utc:double,is_more:boolean>>"
)
LOG_LINES = ("log_id string, line_no bigint, line string")
VIDEO_STORE = (
    "video_id string, channel_id string, title string, view_count bigint, date date, "
    "description string, like_count bigint"
)
JOBS = (
    "job_id bigint, source string, keywords string, users string, geo string, subreddit string, "
    "channel_ids string, playlist_ids string, video_ids string, ids string, urls string, "
    "webtoons string, begin_date string, end_date string"
)
HUBS = ("region string, handle string")
CIRCLES = ("region string, lat double, lon double, radius_km double")
REQUEST_TEMPLATES = (
    "template string, source string, parent string, kind string, meta_key string, url string, "
    "date_format string, pages int"
)
PAGES = ("page_id bigint, url string, html string")
DOCUMENTS = ("doc_id bigint, text string")

TABLES = {
    "responses": RESPONSES,
    "requests": REQUESTS,
    "raw_tweets": RAW_TWEETS,
    "raw_submissions": RAW_SUBMISSIONS,
    "log_lines": LOG_LINES,
    "video_store": VIDEO_STORE,
    "jobs": JOBS,
    "hubs": HUBS,
    "circles": CIRCLES,
    "request_templates": REQUEST_TEMPLATES,
    "pages": PAGES,
    "documents": DOCUMENTS,
}

# --- JSON payloads inside responses.body ----------------------------------------------------

CUSTOM_SEARCH = (
    "queries struct<request:array<struct<totalResults:string>>,"
    "nextPage:array<struct<startIndex:string>>>, items array<struct<link:string>>"
)
RECORD_SEARCH = (
    "status string, response struct<meta:struct<hits:string>,"
    "docs:array<struct<headline:struct<main:string>,pub_date:string,web_url:string>>>"
)
HERALD_SEARCH = "response struct<total:string,results:array<struct<type:string,webUrl:string>>>"
STRAIT_SEARCH = (
    "metadata struct<total:string,endindex:string>, items array<struct<pubdate:string,link:string>>"
)
MORNING_SEARCH = (
    "goo struct<hit_num:struct<num:string>,range:struct<to:string>,"
    "docs:array<struct<ReleaseDate:string,URL:string>>>"
)
SUN_SEARCH = (
    "total_count string, page string, "
    "content_elements array<struct<display_date:string,website_url:string>>"
)
VIDEO_ITEMS = (
    "items array<struct<id:string,snippet:struct<channelId:string,title:string,description:string,"
    "publishedAt:string>,statistics:struct<viewCount:string,subscriberCount:string,"
    "videoCount:string,likeCount:string>>>"
)
PLAYLIST_ITEMS = (
    "nextPageToken string, items array<struct<snippet:struct<resourceId:struct<videoId:string>>>>"
)
CHANNEL_SEARCH = "nextPageToken string, items array<struct<id:struct<videoId:string>>>"
_COMMENT = "struct<id:string,snippet:struct<videoId:string,textDisplay:string,publishedAt:string>>"
COMMENT_THREADS = (
    "nextPageToken string, items array<struct<snippet:struct<totalReplyCount:string,"
    f"topLevelComment:{_COMMENT}>,replies:struct<comments:array<{_COMMENT}>>>>"
)
TOON_COMMENTS = (
    "result struct<commentList:array<struct<commentNo:string,regTime:string,lang:string,"
    "country:string,contents:string>>,pageModel:struct<lastPage:string>>"
)
TAP_ENVELOPE = "data struct<body:string,html:string>"
