from delaymart.cli import main

main()
